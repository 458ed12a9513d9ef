import os
import random

import pytest

WORDS = "lung nodule seen in the left upper lobe on chest image with mild stable change since last study éclair Straße".split()


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def prose(seed: int, words: int) -> str:
    """Made-up text: words in random order, some with marks, over several lines."""
    draw = random.Random(seed)
    out = []
    for i in range(words):
        out.append(draw.choice(WORDS) + str(draw.randrange(50)) * (draw.random() < 0.5) + draw.choice(["", "", ",", "."]))
    return "".join(w + ("\n" if i % 17 == 16 else " ") for i, w in enumerate(out)).strip()


def texts() -> dict[int, str | None]:
    """Made-up documents with copies, near copies, shared passages and odd rows."""
    made: dict[int, str | None] = {i: prose(i, 60 + 13 * i) for i in range(24)}
    passage = prose(99, 60)
    made |= {100: made[3], 101: made[3], 102: made[7] + " edited end", 103: made[9].replace("lung", "heart", 1)}
    made |= {i: prose(i, 40) + "\n" + passage + "\n" + prose(i + 50, 30) for i in range(110, 116)}
    made |= {200: None, 201: "", 202: "   \n\t", 203: "one", 204: "one two three", 205: "x" * 3000, 206: "한국어 문장 " * 80, 207: prose(207, 4000)}
    return made


@pytest.fixture(scope="session")
def corpus():
    return texts()


@pytest.fixture(scope="session")
def documents(spark, corpus):
    """The documents with further columns whose names the operators use themselves."""
    rows = [(i, t, "en", "x", 1, "extra") for i, t in corpus.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, `key` string").repartition(5)


@pytest.fixture(scope="session")
def folder(documents, tmp_path_factory):
    """A table folder holding the documents and labels for some of them."""
    path = tmp_path_factory.mktemp("tables")
    documents.write.parquet(str(path / "documents.parquet"))
    documents.selectExpr("doc_id", "1 as quality", "0 as toxic").write.parquet(str(path / "labels.parquet"))
    return str(path)


@pytest.fixture(scope="session")
def empty_folder(documents, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    documents.limit(0).write.parquet(str(path / "documents.parquet"))
    documents.selectExpr("doc_id", "1 as quality", "0 as toxic").limit(0).write.parquet(str(path / "labels.parquet"))
    return str(path)
