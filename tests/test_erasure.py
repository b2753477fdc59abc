"""Erasing the metadata of removed videos from made-up stores."""

import bz2
import glob
import json
import os

import pytest

from linkharvest.plans import erasure
from linkharvest.sources import snippet_store


def line(id, day, title=None, **more):
    out = {"kind": "k", "etag": "e", "id": id, "retrieved_at": f"2024-05-{day:02} 10:00:00.123456", **more}
    return json.dumps(out | ({"snippet": {"title": title}} if title else {}))


# GONE was found twice and is unavailable now; BACK is available again
FILES = {
    "primary": {"creation_date=2024-05-01/a-3.json.bz2": [line("GONE", 1, "secret one", contentDetails={"x": "secret two"}),
                                                         line("BACK", 1), line("HERE", 1, "kept", extra="kept too"), "{broken"],
                "creation_date=2024-05-02/b-1.json.bz2": [line("BACK", 2, "kept")]},
    "complementary": {"creation_date=2024-05-03/c-2.json.bz2": [line("GONE", 3, description="Video unavailable."),
                                                               line("GONE", 2, "secret three")]},
}


def fill(folder):
    for source, files in FILES.items():
        for name, lines in files.items():
            path = os.path.join(folder, source, name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with bz2.open(path, "wt") as out:
                out.write("\n".join(lines) + "\n")
    return {s: os.path.join(folder, s) for s in FILES}, {s: os.path.join(folder, f"{s}-cleaned") for s in FILES}


def stored_lines(root):
    out = {}
    for path in glob.glob(f"{root}/**/*.bz2", recursive=True):
        with bz2.open(path, "rt") as file:
            out[os.path.relpath(path, root)] = sorted(file.read().splitlines())
    return out


class Stop(Exception):
    pass


@pytest.mark.parametrize("stop_at", [None, "recorded", "a-3.json.bz2", "b-1.json.bz2", "c-2.json.bz2", "moved"])
def test_no_file_keeps_metadata_of_removed_videos(spark, tmp_path, stop_at):
    stores, targets = fill(str(tmp_path))
    before = {s: stored_lines(root) for s, root in stores.items()}

    def step(name):
        if stop_at and name.endswith(stop_at):
            raise Stop

    if stop_at:
        with pytest.raises(Stop):
            erasure.erase_removed(spark, stores, targets, on_move=step)
    rows = erasure.erase_removed(spark, stores, targets)
    assert {s: stored_lines(root) for s, root in stores.items()} == before
    assert sorted((r.source, r.id or "", (r.snippet and r.snippet.title) or "") for r in rows.collect()) == sorted([
        ("primary", "GONE", ""), ("primary", "BACK", ""), ("primary", "HERE", "kept"), ("primary", "", ""),
        ("primary", "BACK", "kept"), ("complementary", "GONE", ""), ("complementary", "GONE", "")])
    after = {s: {f: v for f, v in stored_lines(t).items() if not f.startswith("_")} for s, t in targets.items()}
    assert {s: set(f) for s, f in after.items()} == {s: set(f) for s, f in FILES.items()}
    assert after["primary"]["creation_date=2024-05-02/b-1.json.bz2"] == FILES["primary"]["creation_date=2024-05-02/b-1.json.bz2"]
    assert "secret" not in str([stored_lines(t) for t in targets.values()])
    assert line("HERE", 1, "kept", extra="kept too") in after["primary"]["creation_date=2024-05-01/a-3.json.bz2"]
    assert {r.id for r in snippet_store.known_ids(spark, targets["primary"]).collect()} == {"GONE", "BACK", "HERE"}


def test_stores_without_rows(spark, tmp_path):
    assert erasure.erase_removed(spark, {"primary": str(tmp_path / "none")}, {"primary": str(tmp_path / "new")}) is None
