"""XML files inside ZIP archives: sound archives whole, damaged ones set aside."""

from __future__ import annotations

import zipfile

from subscriber_reports.sources.xml_archives import ingest_archives, read_damaged, read_ingested


def test_archives(spark, tmp_path):
    landing, target = tmp_path / "landing", f"{tmp_path}/target"
    (landing / "deeper").mkdir(parents=True)
    files = {"1.xml": b"<a><b/><c>x</c></a>", "2.xml": b"", "sub/3.xml": b"<a><b></a>", "_4.xml": b"<!DOCTYPE a><a/>"}
    with zipfile.ZipFile(landing / "good.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.mkdir("sub")
        for name, content in files.items():
            archive.writestr(name, content)
    with zipfile.ZipFile(landing / "deeper" / "flipped.zip", "w") as archive:
        archive.writestr("fine.xml", b"<a/>")
        archive.writestr("5.xml", b"<made-up/>" * 50)
    # Made-up damage: one archive is cut off, in another a file's bytes are changed; two are no archives at all.
    whole = (landing / "good.zip").read_bytes()
    (landing / "cut.zip").write_bytes(whole[:len(whole) // 2])
    flipped = landing / "deeper" / "flipped.zip"
    flipped.write_bytes(flipped.read_bytes().replace(b"<made-up/>", b"<made_up/>", 1))
    (landing / "text.zip").write_bytes(b"no archive")
    (landing / "notes.txt").write_bytes(b"not looked at")
    ingest_archives(spark, str(landing), target)
    got = {r.file_name: (r.archive, r.n_bytes, r.ok, r.root_name, r.n_children) for r in read_ingested(spark, target).collect()}
    assert got == {"1.xml": ("good.zip", 19, True, "a", 2), "2.xml": ("good.zip", 0, False, None, None),
                   "sub/3.xml": ("good.zip", 10, False, None, None), "_4.xml": ("good.zip", 16, False, None, None)}
    damaged = {r.archive: r.damage for r in read_damaged(spark, target).collect()}
    assert set(damaged) == {"cut.zip", "flipped.zip", "text.zip"} and all(damaged.values())
    assert damaged["flipped.zip"] == "damaged file 5.xml"
