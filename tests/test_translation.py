"""Translation by sentence, repairs of failed outputs and commits."""

import os
import re
import time
import uuid
from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from bitext.operators.upsert import upsert_hypotheses
from bitext.plans import audits, translation
from bitext.sources.tables import read_table
from bitext.streaming import jobs as streaming


@dataclass(frozen=True)
class Noted:
    """A made-up model that writes down each text it is asked for, and replies
    with the text after a label."""

    folder: str
    label: str = "번역: "

    def __call__(self):
        import os
        import uuid

        def generate(prompts, seeds, config):
            texts = [p.split("English: ", 1)[1].rsplit("<|end|>\n<|start|>user", 1)[0] for p in prompts]
            for text in texts:
                with open(os.path.join(self.folder, uuid.uuid4().hex), "w", encoding="utf-8", newline="") as f:
                    f.write(text)
            return [f" {self.label}{t}\n" for t in texts]

        return generate

    def asked(self):
        out = []
        for name in os.listdir(self.folder):
            with open(os.path.join(self.folder, name), encoding="utf-8", newline="") as f:
                out.append(f.read())
        return sorted(out)


@pytest.fixture
def model(tmp_path):
    folder = tmp_path / uuid.uuid4().hex
    folder.mkdir()
    return Noted(str(folder))


def by_sentence(text):
    """The sentences of a text and the breaks between them."""
    parts, gaps = [""], []
    for run in re.findall(r"\s+|\S+", text.strip()):
        if run.isspace() and ("\n" in run or "\r" in run or parts[-1][-1] in ".!?"):
            gaps.append(run)
            parts.append("")
        else:
            parts[-1] += run
    return [p for p in parts if p], gaps


def test_each_sentence_is_translated_once(spark, data_root, tmp_path, model):
    odd = os.path.join(data_root, "odd")
    notes = read_table(spark, odd, "notes")
    made = [(-i, 1, None, None, t) for i, t in enumerate([" A 3.5 mm cyst. No mass. ", "　", "", None, "a\r\n \nb", "x.y z", "One.\tTwo!  Three"], 1)]
    notes.union(spark.createDataFrame(made, notes.schema)).write.parquet(str(tmp_path / "notes.parquet"))
    done = translation.translate_notes_by_sentence(spark, str(tmp_path), model, str(tmp_path / "out"), stop_after=1, commit_rows=300)
    first = len(model.asked())
    done = translation.translate_notes_by_sentence(spark, str(tmp_path), model, str(tmp_path / "out"), commit_rows=300)
    distinct = set()
    rows = done.collect()
    for r in rows:
        if r["text"] is None:
            assert (r["translated"], r["sentences"]) == (None, 0)
            continue
        parts, gaps = by_sentence(r["text"])
        distinct |= set(parts)
        whole = "".join(g + "번역: " + p for g, p in zip(["", *gaps], parts))
        assert (r["translated"], r["sentences"]) == (whole, len(parts))
    assert len(rows) == notes.count() + len(made)
    assert 0 < first < len(distinct) and model.asked() == sorted(distinct)


def test_only_failed_outputs_are_asked_for_again(spark, data_root, tmp_path, model):
    odd, out = os.path.join(data_root, "odd"), str(tmp_path / "outputs")
    systems = [r[0] for r in read_table(spark, odd, "hypotheses").select("system").distinct().collect()]
    tests = read_table(spark, odd, "test_rows")
    before = upsert_hypotheses(read_table(spark, odd, "hypotheses"))
    failed = {(r["item_id"], r["system"]): r for r in translation.failed_outputs(before, tests).collect()}
    extra = {(r["item_id"], r["system"]) for r in audits.extra_text(before).where("flagged").collect()}
    changed = {(r["item_id"], r["system"]) for r in audits.number_audit(before.join(tests, "item_id")).where("not preserved").collect()}
    sourced = {r["item_id"] for r in tests.where("eng is not null").collect()}
    empty = {(r["item_id"], r["system"]) for r in before.collect() if not (r["translated"] or "").strip()}
    assert set(failed) == {k for k in extra | changed | empty if k[0] in sourced}
    new = translation.retranslate_failed_outputs(spark, odd, dict.fromkeys(systems, model), out, commit_rows=50).collect()
    assert len(model.asked()) == len(new) == len(failed)
    known = {r["hyp_id"] for r in read_table(spark, odd, "hypotheses").collect()}
    assert len({r["hyp_id"] for r in new} - known) == len(new)
    for r in new:
        old = failed[r["item_id"], r["system"]]
        key = r["item_id"], r["system"]
        assert r["attempt"] == old["attempt"] + 1 and r["translated"].startswith("번역: ")
        assert r["reasons"] == [n for n, found in (("empty", empty), ("extra_text", extra), ("number_changed", changed)) if key in found]
    after = upsert_hypotheses(translation.outputs_table(spark, odd, out))
    assert after.join(before, ["hyp_id"], "left_anti").count() == len(new)
    left = translation.failed_outputs(translation.outputs_table(spark, odd, out), tests).count()
    assert left == sum(not r["resolved"] for r in new)


def test_commits_follow_the_number_of_rows(spark, tmp_path, model):
    notes = spark.range(50).select(F.col("id").alias("note_id"), F.concat(F.lit("text "), "id").alias("text"))
    assert translation.translate_notes_into(notes, str(tmp_path / "a"), model, commit_rows=20) == 3
    assert translation.translate_notes_into(notes, str(tmp_path / "a"), model, commit_rows=20) <= 1
    assert len(model.asked()) == 50


def test_batches_grow_while_the_model_is_fast(spark, tmp_path, model, monkeypatch):
    monkeypatch.setattr(translation, "COMMIT_ROWS", 2)
    notes = spark.range(60).select(F.col("id").alias("note_id"), F.concat(F.lit("text "), "id").alias("text"))
    assert translation.translate_notes_into(notes, str(tmp_path / "a"), model) == 4  # of 1, 4, 16 and 9 times two rows
    assert len(model.asked()) == 60
    assert translation.next_size(64, 2 * translation.COMMIT_SECONDS) == 32 and translation.next_size(1, 1e6) == 1


def test_long_texts_are_searched_once_for_sentences(spark):
    text = "One cyst. " * 20_000
    began = time.monotonic()
    found = spark.createDataFrame([(text,)], "text string").select(F.size(translation.sentences("text"))).first()[0]
    assert found == 20_000 and time.monotonic() - began < 30


def test_stopped_table_translation_goes_on(spark, tmp_path, model):
    table = spark.range(40).select((F.col("id") % 7).alias("row"), F.concat(F.lit("text "), "id").alias("text")).repartition(3)
    part = translation.translate_table(table, model, str(tmp_path / "t"), commit_rows=10, stop_after=2)
    assert 0 < part.count() < 40
    whole = translation.translate_table(table, model, str(tmp_path / "t"), commit_rows=10)
    assert sorted(r["translated"] for r in whole.collect()) == sorted(f"번역: text {i}" for i in range(40))
    assert len(model.asked()) == 40 and whole.columns == ["row", "text", "translated"]


def test_stored_replies_are_not_broadcast(spark):
    notes = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (1, "a")], "note_id long, text string")
    replies = spark.createDataFrame([(1, "x"), (1, "x"), (3, "y")], "note_id long, translated string")
    found = streaming.with_replies(notes, replies)
    assert sorted((r["text"], r["translated"]) for r in found.collect()) == [("a", "x"), ("a", "x"), ("b", None), ("c", None)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=merge)" in plan
