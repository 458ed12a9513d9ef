"""Archives written and read back, also with archives inside payloads."""

import base64
import hashlib
from collections import Counter

import pytest

from bitext.llm import archives


def record(number, payload):
    """A made-up record as another program might write it."""
    head = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:page:{number}>\r\ncontent-length:{len(payload.encode())}\r\n\r\n"
    return head + payload + "\r\n\r\n"


def pages():
    """Made-up pages; some payloads hold records, whole or cut, and line ends of all kinds."""
    inner = record(7, "x") + record(8, "y" * 300)
    made = {i: f"<p>page {i}</p>\r\n\r\n" * (i % 7) for i in range(40)}
    made |= {50: inner, 51: "\n" + inner * 30, 52: "a\nWARC/1.", 53: "\nWARC/1.1\r\n", 54: inner[:-40], 55: "\n" + record(9, inner) + "z" * 5000, 56: None, 57: "", 58: "é한 " * 90}
    return made


@pytest.fixture(params=[None, 3000, 700], ids=["one block", "large blocks", "small blocks"])
def blocks(spark, request):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    if request.param:
        spark.conf.set(names[0], request.param)
        spark.conf.set(names[1], 0)
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


def test_pages_come_back_from_archives(spark, tmp_path, blocks):
    made = pages()
    rows = spark.createDataFrame([(i, None if i % 3 else f"http://a b/{i}\n", t) for i, t in made.items()], "page_id long, url string, html string").repartition(2)
    archives.write_archives(rows, str(tmp_path / "a"))
    first = {}
    for i, t in made.items():
        first.setdefault(t or "", i)
    found = archives.read_archives(spark, str(tmp_path / "a")).collect()
    got = Counter((r["type"], r["id"], r["refers_to"], r["payload_bytes"], r["digest"], bytes(r["payload"])) for r in found)
    expected = Counter()
    for i, t in made.items():
        data, one = (t or "").encode(), first[t or ""]
        digest = "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        refers = None if one == i else f"<urn:page:{one}>"
        expected["revisit" if refers else "response", f"<urn:page:{i}>", refers, len(data), digest, b"" if refers else data] += 1
    assert got == expected
    assert {r["url"] for r in found if r["id"] == "<urn:page:3>"} == {"http://a%20b/3%20"}


def test_other_archives_and_damage(spark, tmp_path):
    whole = record(1, "one") + record(2, "two\nWARC/1.0\r\nnot a record") + record(3, "")
    (tmp_path / "a.warc").write_bytes(whole.encode())
    (tmp_path / "b.warc").write_bytes((record(4, "four") + record(5, "cut off"))[:-12].encode())
    (tmp_path / "c.warc").write_bytes((record(6, "six") + "damage" + record(7, "lost")).encode())
    found = archives.read_archives(spark, str(tmp_path)).collect()
    assert {(r["id"][10:-1], bytes(r["payload"])) for r in found} == {("1", b"one"), ("2", b"two\nWARC/1.0\r\nnot a record"), ("3", b""), ("4", b"four"), ("6", b"six")}


def test_small_payloads_repeated_rows_and_empty_tables(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", "same"), (1, "a", "same"), (2, None, "same"), (None, None, "same"), (3, "b", "long text"), (4, "b", "long text")], "page_id long, url string, html string")
    archives.write_archives(rows, str(tmp_path / "small"), least=5)
    assert Counter(r["type"] for r in archives.read_archives(spark, str(tmp_path / "small")).collect()) == {"response": 5, "revisit": 1}
    archives.write_archives(rows, str(tmp_path / "all"))
    assert Counter((r["type"], r["refers_to"]) for r in archives.read_archives(spark, str(tmp_path / "all")).collect()) == {
        ("response", None): 3,
        ("revisit", "<urn:page:1>"): 2,
        ("revisit", "<urn:page:3>"): 1,
    }
    archives.write_archives(rows.limit(0), str(tmp_path / "none"))
    assert archives.read_archives(spark, str(tmp_path / "none")).count() == 0
