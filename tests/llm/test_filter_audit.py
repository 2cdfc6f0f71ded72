"""Filter interactions against filters applied one after another."""

from __future__ import annotations

from itertools import permutations

from kbpulse.llm.filter_audit import adjacent_swaps, document_filter_audit, filter_interactions

WORDS = [f"w{k}" for k in range(250)]


def fails(texts):
    """The failed filters of each (id, text), spelled out."""
    found = {}
    for k, (doc, text) in enumerate(texts):
        text = text or ""
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        found[k] = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any((t or "") == text and d < doc for d, t in texts),
        }
    return found


def expected(rows, labels):
    failed = fails([(doc, text) for doc, text, _ in rows])
    found, removals = {}, {}
    for part in {lang or "" for _, _, lang in rows}:
        members = [k for k, row in enumerate(rows) if (row[2] or "") == part]
        for order in permutations("ABCDE"):
            left = list(members)
            for step, name in enumerate(order, 1):
                gone = [k for k in left if failed[k][name]]
                left = [k for k in left if not failed[k][name]]
                lost = [sum(labels.get(rows[k][0], (0, 0))[which] == 1 for k in gone) for which in (0, 1)]
                redundant = sum(failed[k][name] for k in members) - len(gone)
                alone = sum(failed[k][name] and sum(failed[k].values()) == 1 for k in members)
                found[part, "".join(order), step] = (len(left), len(gone), redundant, alone, *lost)
                removals[part, name] = removals.get((part, name), 0) + len(gone)
    return {key: (*row, removals[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def test_swaps_visit_every_order():
    for things in range(6):
        order = list(range(things))
        seen = {tuple(order)}
        for k in adjacent_swaps(things):
            order[k : k + 2] = reversed(order[k : k + 2])
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert seen == set(permutations(range(things)))


def test_equals_filters_applied_in_turn(spark, tmp_path):
    long = " ".join(WORDS)
    texts = [long, long + " #", "Short", "Short", None, "", " \t\n", " ".join(WORDS[:90] * 3), long.upper(), long.upper(), "é" * 40 + "A", "a|b\vc", long]
    rows = [(k, text, [None, "en", "de", ""][k % 4]) for k, text in enumerate(texts * 2)]
    labels = {0: (1, 0), 2: (1, 1), 3: (None, 1), 7: (0, 0), 99: (1, 1)}
    spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, part string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {tuple(r[:3]): tuple(r[3:]) for r in document_filter_audit(spark, str(tmp_path)).collect()}
    assert got == expected(rows, labels)


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    rows = [(1, "x", "en"), (1, "x", "en"), (2, "x", "en"), (None, "x", "en"), (None, "x", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    first = document_filter_audit(spark, str(tmp_path)).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.removed, first.kept) == (1, 4)


def test_other_filters_and_no_rows(spark):
    rows = spark.createDataFrame([(1, True, None), (1, True, True), (None, False, True)], "part int, low boolean, high boolean")
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.shapley) for r in filter_interactions(rows, ["low", "high"], "part").collect()}
    assert got[1, "lowhigh", 1] == (0, 2, 3)
    assert got[1, "highlow", 1] == (1, 1, 1)
    assert got[None, "highlow", 2] == (0, 0, 0)
    assert filter_interactions(rows.limit(0), ["low", "high"], "part").collect() == []
