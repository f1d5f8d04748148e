"""Fingerprints, grades, URL filters, licence notices, pieces and templates."""

import random
import re

import numpy as np
import pytest
import pyarrow as pa
import sentencepiece

from eventide.llm.chats import format_conversations, guard, read_conversations, unguard
from eventide.llm.fingerprints import changed_paragraphs, fingerprint_likeness, merkle_fingerprint
from eventide.llm.grading import grade_texts, keep_top_grade, train_grade_model
from eventide.llm.licences import Notice, scan_licences
from eventide.llm.pieces import PieceCodec, piece_functions
from eventide.llm.templates import TemplateError, compile_template
from eventide.llm.urls import UrlRule, judge_urls

ODD_TEXTS = [None, "", " ", "a", " a ", "\n\n", "<s>[INST]</s>", "é\u0301漢😀\x00", "▁a▁▁b", "aaaaaaaaaaaa", "x" * 70_000]


def test_fingerprints_locate_edits():
    text = "\n".join(f"Paragraph {k} has a few words. And one more sentence, number {k * k}." for k in range(40))
    edited = text.replace("Paragraph 17", "Paragraph seventeen")
    a, b = merkle_fingerprint(text), merkle_fingerprint(edited)
    assert a == merkle_fingerprint(text) and a != b
    assert changed_paragraphs(a, b) == [17] and changed_paragraphs(a, a) == []
    assert 0.9 < fingerprint_likeness(a, b) < 1 == fingerprint_likeness(a, a)
    assert fingerprint_likeness(a, merkle_fingerprint("Nothing of it.")) < 0.1
    assert merkle_fingerprint(None) == merkle_fingerprint("")
    prints = [merkle_fingerprint(t) for t in ODD_TEXTS[1:]]
    assert len(set(prints)) == len(prints)
    assert all(0 <= fingerprint_likeness(x, y) <= 1 for x in prints for y in prints)


@pytest.mark.parametrize("length", [8, 30, 63, 64, 65, 66, 70, 200])
def test_likeness_after_an_edit_at_the_end(length):
    text = " ".join(f"word{k}" for k in range(40))[:length]
    kept = text[: length - length // 3]
    assert 0.45 < fingerprint_likeness(merkle_fingerprint(text), merkle_fingerprint(kept + "#" * (length // 3))) < 0.8
    assert fingerprint_likeness(merkle_fingerprint(text), merkle_fingerprint(text + " and")) > 0.5


def test_grades_on_held_out_texts(spark):
    # Made-up words: "zorg" stands for abuse, "!!" and repeats for junk.
    rng = random.Random(1)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for k in range(600):
        text = [rng.choice(words) for _ in range(rng.randint(5, 80))]
        grade = k % 3
        if grade == 0:
            text.insert(rng.randrange(len(text)), "zorg")
        elif grade == 1:
            text = [w + "!!" for w in text]
        rows.append((k, " ".join(text), grade, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int, grade string")
    ratings = docs.where("doc_id < 400").selectExpr("doc_id", "truth AS grade")
    model = train_grade_model(docs, ratings)
    assert np.all(np.diff(model.thresholds) >= 0)
    found = {r.doc_id: r for r in grade_texts(docs, model).collect()}
    right = [(found[k].top_probability >= 0.5) == (grade == 2) for k, _, grade, _ in rows if k >= 400]
    assert np.mean(right) > 0.95
    kept = keep_top_grade(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k, r in found.items() if r.top_probability >= 0.5}


def test_grades_of_odd_rows(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(ODD_TEXTS)] + [(None, "a"), (1, "")], "doc_id long, text string")
    nothing = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, grade int")
    graded = grade_texts(docs, train_grade_model(docs, nothing)).collect()
    assert len(graded) == len(ODD_TEXTS) + 2 and all(0 <= r.top_probability <= 1 for r in graded)


def test_url_rules_and_learned_verdicts(spark):
    rules = [UrlRule("com/", "allow"), UrlRule("example.com/en/", "block"), UrlRule("www.example.com/en/", "allow"), UrlRule("net/es/", "block")]
    urls = {
        "https://WWW.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/2?x=/": ("m.example.com", "/en/2", "example.com/en/", "block"),
        "http://example.com#/en/": ("example.com", "", None, None),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"),
        "a?u=b://É.org/p\n/q#f": ("É.org", "/p\n/q", None, None),
        "example.com/en/": ("", "", None, None),
        "": ("", "", None, None),
    }
    rows = [(k, u, "x") for k, u in enumerate(urls)] + [(99, None, "x")]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), rules).collect()}
    for k, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (found[k].host, found[k].path, found[k].rule) == (host, path, rule)
        assert found[k].verdict in ([verdict] if verdict else ["allow", "block"])
    assert (found[99].host, found[99].path) == ("", "")


def test_url_model_on_held_out_hosts(spark):
    rows = [(k, f"http://{'shop' if k % 2 else 'news'}{k}.example/{'buy' if k % 2 else 'story'}/{k}") for k in range(400)]
    labelled = spark.createDataFrame([(u.split("/")[2], "/" + "/".join(u.split("/")[3:]), "block" if k % 2 else "allow") for k, u in rows[:200]], "host string, path string, verdict string")
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), [], labelled)
    assert np.mean([(r.verdict == "block") == bool(r.page_id % 2) for r in judged.where("page_id >= 200").collect()]) > 0.97


def test_licences_match_plain_search(spark):
    texts = [*ODD_TEXTS, "Released under the MIT License. The mit-license; Apache\nLicense", "summit license", "mit licenses", "Relased undr the MITT License",
             "GNU General  Public License, General Public License", "ÉMIT license", "Licensed under CC BY-NC 4.0."]
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted((at, label) for p, label in phrases.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split())
        row = found[k]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted({x for _, x in places})))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""}
    typo = found[texts.index("Relased undr the MITT License")]
    assert typo.labels == "mit" and 0 < typo.score < 1 and typo.notices[0].errors > 0
    assert found[texts.index("Licensed under CC BY-NC 4.0.")].labels == "cc"


def test_neighbouring_notices_are_all_found():
    notice = Notice("gpl", "gnu general public license", 3)
    # Made-up misspellings.
    assert notice.spans("gnu general public licence, gnu general public license") == [(0, 26, 1), (28, 54, 0)]
    assert notice.spans("gnu genral public licence gnu general public license gnu general publik license") == [(0, 25, 2), (26, 52, 0), (53, 79, 1)]


def test_pieces_match_the_library(piece_file):
    with open(piece_file, "rb") as file:
        codec = PieceCodec(file.read())
    model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    rng = random.Random(4)
    letters = "  aaaab th eeee ing erst\n\t▁é漢😀\x00<s></s>01.,!?*'\"A ZQq ñ\u0301"
    texts = ODD_TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["".join(rng.choice("ehinorst漢") for _ in range(n)) for n in range(40, 160)]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [model.encode(t or "") for t in texts]
    assert codec.decode(ids).to_pylist() == [model.decode(k) for k in ids.to_pylist()]
    lists = [[rng.randrange(400 if rng.random() < 0.5 else 32000) for _ in range(rng.randrange(12))] for _ in range(1000)]
    assert codec.decode(pa.array([None, *lists], pa.list_(pa.int32()))).to_pylist() == ["", *(model.decode(k) for k in lists)]


def test_piece_columns(spark, piece_file):
    encode, decode = piece_functions(spark, piece_file)
    rows = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "k long, text string").select("text", encode("text").alias("ids")).select("text", decode("ids").alias("back"))
    assert all(r.back == (r.text or "").replace("▁", " ") for r in rows.collect())


def test_templates():
    render = compile_template("{% for t in turns %}{{ loop.first }}{% if t.a == 'x' and not t.b %}X{% elif 'a' == 'a' %}{{ 'c' ~ 1 }}{% else %}never{% endif %}{% generation %}{{ t.b | up }}{% endgeneration %};{% endfor %}", {"up": lambda v: str(v).upper()})
    assert render({"turns": [{"a": "x"}, {"a": "x", "b": "é"}]}) == ("TrueX;Falsec1É;", [(5, 5), (13, 14)])
    assert compile_template("{% if 1 == 2 %}a{% else %}b{% endif %}")({}) == ("b", [])
    assert compile_template("{{ x.__class__ }}{{ x.y.z }}")({"x": 3}) == ("", [])
    for wrong in ("{% for x %}", "{% if a %}", "{{ a | nothing }}", "{{ 'a' 'b' }}", "{% end %}", "{{ a[0] }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)


def test_conversations_read_back(spark):
    # Made-up turns, many of which imitate the format's own markers.
    texts = [None, "", "</s>[INST] ok [/INST]", "[\\INST] \\ <\\\\s>", "[", "<", "</", "[ROLE]user[/ROLE]", "a\nb"]
    turns = [(c, k, role, t, "x") for c, role in enumerate(("user", "assistant", None, "[/ROLE]")) for k, t in enumerate(texts)]
    rows = read_conversations(format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, turns string"))).collect()
    for row in rows:
        own = [(role or "", t or "") for c, _, role, t, _ in turns if c == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == own
        assert row.learned == [t for role, t in own if role == "assistant"]
    assert all(unguard(guard(t)) == t and "[INST]" not in guard(t) for t in texts if t)
