"""The corpus pipeline: what each stage takes out, on made-up documents."""

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def texts():
    """Sentences of invented words, with copies, a shared passage, a made-up credential and random letters."""
    rng = random.Random(1)
    parts = ["ta", "mi", "lor", "en", "sa", "ku", "dan", "vi", "po", "rel"]
    vocabulary = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(400)]

    def line():
        return " ".join(rng.choice(vocabulary) for _ in range(9))

    own = {i: "\n".join(line() for _ in range(12)) for i in range(40)}
    shared = "\n".join(line() for _ in range(4))
    own[3] += "\n" + shared
    own[7] = shared + "\n" + own[7]
    own[20] = own[10]
    own[21] = own[10].replace(own[10].split()[50], "changed", 1)
    own[30] += "\nkey Zx9kQ2mPp4LrT8vYw3Nc7Bd1 here"
    own[31] = " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(8)) for _ in range(90))
    own[32], own[33] = None, "123 !"
    return own


def test_each_stage_takes_effect(spark, tmp_path, texts):
    docs = spark.createDataFrame([(i, t, None if i == 31 else "xx", "s", len(t or "")) for i, t in texts.items()], DOCS)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), f"test_{name}")
        if name != "packed":
            assert docs.columns == columns
            kept[name] = {r.doc_id: r.text for r in docs.collect()}
    known, lines, near, clean = kept.values()
    assert known == {i: t for i, t in texts.items() if i not in (31, 32, 33)}
    shared = "\n".join(texts[3].split("\n")[-4:])
    assert lines[3] == texts[3] and lines[7] == texts[7].replace(shared + "\n", "")
    assert all(lines[i] == t for i, t in known.items() if i not in (7, 20, 21))
    # Copies lose their lines before, so at most one of the emptied texts is left.
    assert set(known) - set(near) <= {20, 21} and all(near[i] == lines[i] for i in near)
    assert clean == {i: t.replace("Zx9kQ2mPp4LrT8vYw3Nc7Bd1", "[secret]") for i, t in near.items()}
    assert {r.doc_id for r in docs.collect()} == set(near)


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
