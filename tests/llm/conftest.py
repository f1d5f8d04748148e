import pytest


@pytest.fixture(scope="session")
def piece_file():
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
