"""Restarts, new checkpoints, replaced models and inputs of the wrong shape."""

import hashlib
import os
from collections import Counter
from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from bitext.functions.text import normalize_text
from bitext.operators.inference import generate
from bitext.operators.tokenize import decode
from bitext.operators.upsert import upsert_corpus, upsert_hypotheses
from bitext.plans import audits, evaluation, training, translation
from bitext.sources import read_csv, read_table, store
from bitext.sources.tables import CORPUS_ROWS, PAIRS, _require_columns
from bitext.streaming import jobs as streaming


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def in_files(df, folder, name, files):
    """Store a table as a folder of several files, so that a stream takes several batches."""
    df.repartition(files).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_second_checkpoint_adds_to_an_existing_table(spark, odd, tmp_path):
    corpus = read_table(spark, odd, "corpus_rows").where("doc_id % 4 = 0")
    first, second = (corpus.where(f"pmod(xxhash64(sn, delivered_at), 2) = {i}") for i in (0, 1))
    for rows, folder in ((first, "a"), (second, "b")):
        in_files(rows, str(tmp_path / folder), "corpus_rows", 3)
    table = str(tmp_path / "snapshot")
    streaming.stream_ingest_corpus(spark, str(tmp_path / "a"), table, str(tmp_path / "checkpoint-a"))
    streaming.stream_ingest_corpus(spark, str(tmp_path / "b"), table, str(tmp_path / "checkpoint-b"))
    batches = len(store.list_children(spark, f"{table}/snapshot"))
    again = streaming.stream_ingest_corpus(spark, str(tmp_path / "b"), table, str(tmp_path / "checkpoint-b"))
    assert same(again, upsert_corpus(corpus))
    assert len(store.list_children(spark, f"{table}/snapshot")) == batches == 6


def test_replayed_batch_is_added_once(spark, tmp_path):
    def newest(rows):
        return rows.groupBy("key").agg(F.max("value").alias("value"))

    table = str(tmp_path / "t")
    schema = spark.range(0).selectExpr("id as key", "id as value").schema
    for i in range(6):
        rows = spark.createDataFrame([(1, i), (i, 0)], schema)
        for _ in range(2):
            store.append_changes(rows, table, schema, newest, name=f"batch-{i}")
    assert sorted(map(tuple, newest(store.read_batches(spark, table, schema)).collect())) == [(0, 0), (1, 5), (2, 0), (3, 0), (4, 0), (5, 0)]
    assert len(store.list_children(spark, table)) == 6


@dataclass
class Tagged:
    """A made-up model that replies with its tag. Its repr does not tell two apart."""

    tag: str

    def __repr__(self):
        return "Tagged()"

    def __call__(self):
        return lambda prompts, seeds, config: [self.tag] * len(prompts)


def test_each_job_gets_its_own_model(spark):
    rows = spark.range(40).select("id", F.lit("x").alias("prompt"), F.col("id").alias("seed"))
    for tag in ("one", "two"):
        replies = generate(rows, "id", "prompt", "seed", Tagged(tag)).select("reply").distinct().collect()
        assert [r["reply"] for r in replies] == [tag]


@dataclass
class Counted:
    """A made-up model that notes in a folder each time it is loaded."""

    folder: str

    def __call__(self):
        import os
        import uuid

        open(os.path.join(self.folder, f"{os.getpid()}-{uuid.uuid4().hex}"), "w").close()
        return lambda prompts, seeds, config: prompts


def test_model_is_loaded_once_per_worker(spark, tmp_path):
    rows = spark.range(64).select("id", F.lit("x").alias("prompt"), F.col("id").alias("seed"))
    for _ in range(3):
        generate(rows, "id", "prompt", "seed", Counted(str(tmp_path)), partitions=16).count()
    loads = Counter(name.split("-")[0] for name in os.listdir(tmp_path))
    assert loads and max(loads.values()) == 1


class Short:
    """A made-up model that loses a reply."""

    def __call__(self):
        return lambda prompts, seeds, config: prompts[1:]


def test_wrong_number_of_replies_fails(spark):
    rows = spark.range(4).select("id", F.lit("x").alias("prompt"), F.col("id").alias("seed"))
    with pytest.raises(Exception, match="replies for"):
        generate(rows, "id", "prompt", "seed", Short()).collect()


def test_missing_column_fails(spark, odd, tmp_path):
    read_table(spark, odd, "corpus_rows").withColumnRenamed("domain", "field").write.parquet(str(tmp_path / "corpus_rows.parquet"))
    with pytest.raises(ValueError, match="domain"):
        read_table(spark, str(tmp_path), "corpus_rows")
    with pytest.raises(ValueError, match="output"):
        _require_columns(spark, str(tmp_path / "corpus_rows.parquet"), PAIRS)


def test_csv_files_of_one_folder_must_share_a_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("input,output\nx,y\n")
    (tmp_path / "b.csv").write_text("output,input\ny,x\n")
    pairs = PAIRS["input"], PAIRS["output"]
    schema = type(PAIRS)(list(pairs))
    with pytest.raises(Exception):
        read_csv(spark, [str(tmp_path)], schema).collect()
    apart = read_csv(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], schema)
    assert [tuple(r) for r in apart.collect()] == [("x", "y")] * 2


def test_csv_value_that_does_not_parse_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("doc_id\nseven\n")
    with pytest.raises(Exception, match="does not parse"):
        read_csv(spark, [str(tmp_path / "a.csv")], type(CORPUS_ROWS)([CORPUS_ROWS["doc_id"]])).collect()


def test_reply_cut_inside_a_character_decodes(spark):
    ids = list("결절".encode())[:-1]
    rows = spark.createDataFrame([(ids,), ([],), (None,)], "ids array<long>")
    assert [r[0] for r in rows.select(decode("ids")).collect()] == [bytes(ids).decode("utf-8", "replace"), "", None]


def test_refresh_mends_repeats_and_other_lengths(spark, odd, tmp_path):
    pairs = read_table(spark, odd, "corpus_rows")
    wanted = training.refresh_training_set(spark, odd, table_dir=str(tmp_path / "new"))
    old = training.build_training_set(spark, odd, out_dir=str(tmp_path / "old"), max_length=64)
    table = str(tmp_path / "table")
    store.write_next(old.unionByName(training.build_training_set(spark, odd, out_dir=str(tmp_path / "right"))), table)
    assert pairs.count() and same(training.refresh_training_set(spark, odd, table_dir=table), wanted)


def test_stopped_test_set_translation_goes_on(spark, odd, tmp_path):
    out = str(tmp_path / "outputs")
    tests = read_table(spark, odd, "test_rows")
    source = tests.select(F.col("item_id").alias("note_id"), normalize_text("eng").alias("text"))
    replies = f"{out}_replies/{hashlib.sha1(b'new').hexdigest()[:12]}-00000"
    translation.translate_notes_into(source, replies, Tagged("before"), batches=4, stop_after=2)
    new = translation.translate_test_set(spark, odd, "new", Tagged("after"), out, batches=4)
    found = {r["translated"]: r["count"] for r in new.groupBy("translated").count().collect()}
    assert new.count() == tests.count() and found["before"] > 0 and found["after"] > 0
    assert found.get(None, 0) == tests.where("eng is null").count()
    later = translation.translate_test_set(spark, odd, "new", Tagged("later"), out)
    assert later.where("attempt = 2 and translated = 'later'").count() == tests.where("eng is not null").count()


class Reference:
    """A made-up model that always gives the same Korean sentence."""

    def __call__(self):
        return lambda prompts, seeds, config: ["폐 결절 이 보인다 ."] * len(prompts)


def test_translate_and_score_gives_the_scores_of_its_outputs(spark, tmp_path):
    tests = [(1, "폐 결절 이 보인다 .", "a lung nodule"), (2, "정상 이다 .", "normal"), (3, None, "x")]
    spark.createDataFrame(tests, "item_id long, kor string, eng string").write.parquet(str(tmp_path / "test_rows.parquet"))
    spark.createDataFrame([], "hyp_id long, item_id long, system string, attempt int, translated string, generated_at timestamp").write.parquet(str(tmp_path / "hypotheses.parquet"))
    spark.createDataFrame([], "word string, stem string").write.parquet(str(tmp_path / "stem_lexicon.parquet"))
    spark.createDataFrame([], "word string, synonym string").write.parquet(str(tmp_path / "synonym_lexicon.parquet"))
    [row] = translation.translate_and_score(spark, str(tmp_path), "new", Reference()).collect()
    precision = (6 / 10) * (4 / 8) * (3 / 6) * (2 / 4)
    assert (row["pairs"], row["null_references"]) == (2, 1)
    assert row["bleu"] == pytest.approx(precision**0.25)


def test_system_without_a_scored_item_has_no_meteor_row(spark, odd, tmp_path):
    for name in ("stem_lexicon", "synonym_lexicon"):
        read_table(spark, odd, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame([(1, None, "x"), (2, "y", "y")], "item_id long, kor string, eng string").write.parquet(str(tmp_path / "test_rows.parquet"))
    outputs = [(1, 1, "unscored", 1, "a"), (2, 2, "scored", 1, "y")]
    rows = spark.createDataFrame(outputs, "hyp_id long, item_id long, system string, attempt int, translated string")
    rows.withColumn("generated_at", F.current_timestamp()).write.parquet(str(tmp_path / "hypotheses.parquet"))
    assert [r["system"] for r in evaluation.corpus_meteor(spark, str(tmp_path)).collect()] == ["scored"]


def test_any_table_can_be_translated(spark, tmp_path):
    rows = spark.createDataFrame([(1.5, "a", "old"), (2.5, None, "old")], "`odd name` double, body string, translated string")
    done = translation.translate_table(rows, Tagged(" 가 "), str(tmp_path / "out"), text="body")
    assert done.columns == ["odd name", "body", "translated"]
    assert sorted(map(tuple, done.collect())) == [(1.5, "a", "가"), (2.5, None, None)]
    with pytest.raises(ValueError):
        translation.translate_table(rows, Tagged("x"), str(tmp_path / "no"), text="text")


def test_flat_results_score_like_their_systems(spark, odd):
    joined = evaluation.joined_outputs(upsert_hypotheses(read_table(spark, odd, "hypotheses")), read_table(spark, odd, "test_rows"))
    lexicons = read_table(spark, odd, "stem_lexicon"), read_table(spark, odd, "synonym_lexicon")
    one = joined.where("system = 'tuned'")
    [flat] = evaluation.evaluate_results_table(one, *lexicons, reference="reference").collect()
    [full] = evaluation.evaluation(one, *lexicons).collect()
    for name in ("bleu", "meteor", "pairs", "null_references"):
        assert flat[name] == pytest.approx(full[name])
    [none] = evaluation.evaluate_results_table(one.limit(0), *lexicons, reference="reference").collect()
    assert tuple(none) == (None, None, 0, 0)


def test_training_examples_from_stored_pairs(spark, tmp_path):
    rows = [("dev", 7, "a", "b"), ("dev", 7, "a", "b"), (None, 8, "", "c"), ("x", 9, None, "c")]
    pairs = spark.createDataFrame(rows, "split string, page int, input string, output string")
    done = training.build_training_set_from_pairs(pairs, str(tmp_path / "out"), max_length=16)
    assert done.columns[:3] == ["split", "page", "prompt"] and done.count() == 3
    assert done.where("size(input_ids) = 16 and size(attention_mask) = 16 and truncated").count() == 3
    with pytest.raises(ValueError, match="output"):
        training.build_training_set_from_pairs(pairs.drop("output"), str(tmp_path / "no"))


def character_f(rows):
    """Character n-gram F-score by plain counting."""
    precision, recall = [], []
    for n in range(1, 7):
        match = left = right = 0
        for prediction, reference in rows:
            p, r = ("".join((x or "").split()) for x in (prediction, reference))
            a, b = (Counter(x[i : i + n] for i in range(len(x) - n + 1)) for x in (p, r))
            match, left, right = match + (a & b).total(), left + a.total(), right + b.total()
        if left and right:
            precision.append(match / left)
            recall.append(match / right)
    p, r = (sum(x) / len(x) if x else 0 for x in (precision, recall))
    return 5 * p * r / (4 * p + r) if p + r else 0


def test_character_f_score_equals_plain_counting(spark, odd):
    rows = [(1, "s", "ab c", "abd"), (1, "t", None, "가"), (2, "t", "가나 다", "가나다라")]
    scored = spark.createDataFrame(rows, "item_id long, system string, translated string, reference string")
    got = {r["system"]: r["chrf"] for r in evaluation.chrf(scored).collect()}
    assert got["s"] == pytest.approx(0.388889, abs=1e-6)
    assert got["t"] == pytest.approx(character_f([r[2:] for r in rows if r[1] == "t"]))
    whole = evaluation.scored_set(evaluation._joined(spark, odd)).where("system = 'base'")
    expected = character_f([tuple(r) for r in whole.select("translated", "reference").collect()])
    assert evaluation.chrf(whole).first()["chrf"] == pytest.approx(expected)


def test_reply_lengths_are_judged_per_note(spark, odd, tmp_path):
    notes = [(1, "A", "x" * 100), (1, "A", "x" * 100), (2, "A", "x" * 10), (3, None, "y" * 10), (4, "A", " ")]
    spark.createDataFrame(notes, "note_id long, category string, text string").select(
        "note_id", F.lit(1).cast("long").alias("subject_id"), "category", F.current_timestamp().alias("charted_at"), "text"
    ).write.parquet(str(tmp_path / "notes.parquet"))
    replies = [(1, "z" * 10), (1, "z" * 10), (2, "z" * 20)]
    spark.createDataFrame(replies, "note_id long, translated string").write.parquet(str(tmp_path / "note_replies.parquet"))
    rows = {r["category"]: tuple(r)[1:] for r in audits.note_reply_length_audit(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert rows == {"A": (2, 0, 1, 1, pytest.approx(1.05)), None: (1, 1, 0, 0, None)}
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {(1, 0.1, "short"), (2, 2.0, "long")}
