import hashlib
import os
import tempfile

from riskframe.llm import warc

DATE = "2024-01-31T00:00:00Z"


def pages(spark, n=2500):
    return spark.range(n).selectExpr(
        "id as page_id", "if(id % 50 = 3, null, concat('http://x.org/', id)) as url",
        "if(id % 60 = 7, null, repeat(concat('é line ', id, '\r\n\r\n'), cast(id % 90 as int))) as html", "'x' as record",
    )


def test_archives_are_read_as_written(spark):
    records = warc.page_records(pages(spark), DATE)
    path = os.path.join(tempfile.mkdtemp(prefix="warc-"), "archives")
    warc.write_archives(records, path)
    expected = {}
    for r in records.orderBy("archive", "position").collect():
        data = r.record.encode() + b"\r\n\r\n"
        at = expected.setdefault(r.archive, [])
        at.append((at[-1][0] + len(at[-1][1]) if at else 0, data))
    got = {}
    for r in warc.read_archives(spark, path).collect():
        got.setdefault(r.archive, []).append((r.offset, bytes(r.record)))
    assert {k: sorted(v) for k, v in got.items()} == expected and len(got) == 3


def test_damaged_lengths_do_not_hide_later_records():
    record = b"WARC/1.1\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    wrong = record.replace(b" 4", b" 9")
    data = record + wrong + record
    assert [data[a:b] for a, b in warc.record_spans(data)] == [record, wrong, record]
    assert list(warc.record_spans(b"")) == []
    assert [b"".join([data[a:b]]) for a, b in warc.record_spans(data[:-6])] == [record, wrong, record[:-6]]


def test_audit_finds_exactly_the_damage(spark, monkeypatch):
    monkeypatch.setattr(warc, "LEAF_BYTES", 500)
    monkeypatch.setattr(warc, "FAN_OUT", 4)
    first = {(f"a{i % 3}", 100 * (i // 3)): b"record %d" % i for i in range(400)}
    second = dict(first)
    second[("a1", 700)] = b"changed"
    del second[("a2", 0)]
    second[("a0", 99_999)] = b"added"
    second[("new", 5)] = b"archive"
    frames = [copy_of(spark, side) for side in (first, second)]
    hashed = lambda side, k: hashlib.sha256(side[k]).hexdigest() if k in side else None
    expected = {(*k, hashed(first, k), hashed(second, k)) for k in {*first, *second} if first.get(k) != second.get(k)}
    found = warc.fixity_audit(*frames).selectExpr("archive", "coalesce(first_offset, second_offset)", "first_sha256", "second_sha256")
    assert {tuple(r) for r in found.collect()} == expected
    assert warc.fixity_audit(frames[0], frames[0]).count() == 0
    assert warc.fixity_audit(frames[0].limit(0), frames[0].limit(0)).count() == 0
    assert warc.fixity_audit(frames[0], frames[0].limit(0)).count() == len(first)


def copy_of(spark, records):
    rows = [(*k, v, "x", 1) for k, v in records.items()]
    return spark.createDataFrame(rows, "archive string, offset long, record binary, hash string, copy int")


def test_lost_bytes_do_not_spread_to_later_records(spark, monkeypatch):
    monkeypatch.setattr(warc, "LEAF_BYTES", 1000)
    monkeypatch.setattr(warc, "FAN_OUT", 4)

    def record(name, body):  # made up for the test
        return b"WARC/1.1\r\nWARC-Record-ID: <%s>\r\n\r\n%s\r\n\r\n" % (name, body)

    def laid_out(records):
        at, out = 0, {}
        for r in records:
            out["a", at] = r
            at += len(r)
        return out

    records = [record(b"r%d" % i, b"text %d " % i * (i % 7)) for i in range(200)]
    records[20] = records[21] = records[150]  # stored three times
    other = list(records)
    other[30] = other[30].replace(b"text 30 ", b"text", 1)
    other[90] = record(b"r90", b"else")
    del other[150], other[60]
    other.append(record(b"new", b""))
    frames = [copy_of(spark, laid_out(side)) for side in (records, other)]
    rows = warc.fixity_audit(*frames, moved=True).collect()
    damage = sorted((r.record_id, r.finding) for r in rows if r.finding != "moved")
    assert damage == [("new", "only in second"), ("r150", "only in first"), ("r30", "changed"), ("r60", "only in first"), ("r90", "changed")]
    assert all(r.first_sha256 == r.second_sha256 and r.first_offset != r.second_offset for r in rows if r.finding == "moved")
    assert {r.record_id for r in rows if r.finding == "moved"} >= {f"r{i}" for i in range(31, 200) if i not in (60, 90, 150)}
    assert warc.fixity_audit(*frames).count() == 5


def test_audit_of_nulls(spark):
    one, two = (copy_of(spark, {("a", 0): None, ("a", 5): b"x", (None, None): last}) for last in (b"y", None))
    assert [r[:5] for r in warc.fixity_audit(one, two).collect()] == [("", None, "changed", 0, 0)]
    assert warc.fixity_audit(two, two).count() == 0
