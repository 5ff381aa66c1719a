"""Corrected deliveries against a comparison of all pairs of files, and lost sales read again, on made-up files."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerline.operators.deliveries import corrected_deliveries

FILES, LINES = "file_name string, arrived_at timestamp, source string", "file_name string, line_no long, line string"


def by_all_pairs(files, contents, least):
    found = {}
    for name, arrived, _ in files:
        own, options = contents[name], []
        for other, earlier, _ in files:
            both = len(own & contents[other])
            if earlier < arrived and own and contents[other] and both / len(own | contents[other]) >= least:
                options.append((-both / len(own | contents[other]), earlier, other, len(own) - both, len(contents[other]) - both))
        if options:
            overlap, _, other, added, removed = min(options)
            found[name] = (other, -overlap, added, removed)
    return found


@pytest.mark.parametrize("least", [0.8, 0.5])
def test_all_corrected_files_are_found(spark, least):
    rng = random.Random(7)
    common = [f"common {i}" for i in range(6)]
    bodies = [[f"line {n} {i}" for i in range(rng.randint(1, 30))] + rng.sample(common, rng.randint(0, 6)) for n in range(12)] + [common[:4], common[:5]]
    files, lines, contents = [], [], {}
    for n in range(90):
        body = list(rng.choice(bodies))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            body[rng.randrange(len(body))] = f"changed {rng.randrange(40)}"
        rng.shuffle(body)
        name = f"f{n:02d}"
        files.append((name, dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(60)), "web"))
        contents[name] = set(body)
        lines += [(name, i + 1, t) for i, t in enumerate(["header", *(b + rng.choice(["", "\r"]) for b in body), "", body[0]])]
    files.append(("empty", dt.datetime(2024, 2, 1), None))
    contents["empty"] = set()
    lines += [("not listed", i + 1, t) for i, t in enumerate(["header", *bodies[0]])]
    found = corrected_deliveries(spark.createDataFrame(files, FILES), spark.createDataFrame(lines, LINES), least).collect()
    expected = by_all_pairs(files, contents, least)
    assert {r.file_name: tuple(r)[1:] for r in found} == expected and len(found) == len(expected) > 30
