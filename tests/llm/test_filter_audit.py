"""The filter audit against running the filters in every order. All texts are made up."""

import random
from itertools import permutations

from sheetlens.llm import filter_audit


def _failures(docs):
    smallest = {}
    for doc, text, _ in docs:
        if doc is not None:
            smallest[text or ""] = min(doc, smallest.get(text or "", doc))
    failures = []
    for doc, text, _ in docs:
        text = text or ""
        words = text.encode().split()
        failures.append({
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": doc is not None and smallest[text] < doc,
        })
    return failures


def _step_by_step(docs, good, toxic):
    failures, rows = _failures(docs), {}
    for part in {source or "" for _, _, source in docs}:
        members = [i for i, (_, _, source) in enumerate(docs) if (source or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, start=1):
                gone = [i for i in left if failures[i][name]]
                left = [i for i in left if not failures[i][name]]
                total[name] += len(gone)
                failing = [i for i in members if failures[i][name]]
                alone = sum(sum(failures[i].values()) == 1 for i in failing)
                losses = [sum(docs[i][0] in marked for i in gone) for marked in (good, toxic)]
                rows[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), alone, *losses]
        for (of, order, step), row in rows.items():
            if of == part:
                row.append(total[order[step - 1]])
    return {(*key, *row) for key, row in rows.items()}


def test_audit_matches_running_every_order(spark):
    rng = random.Random(6)
    words = ["plain", "Word", "X", "50%", "é", *(f"w{i}" for i in range(60))]
    docs = []
    for i in range(150):
        text = " ".join(rng.choices(words[rng.choice([0, 5]) :][: rng.choice([4, 70])], k=rng.choice([3, 49, 50, 80])))
        docs.append((i, text, rng.choice(["s1", "s1", "s2", None, ""])))
        docs += [(1000 + i, text, "s1")] * rng.choice([0, 0, 1, 2])
    docs += [(2000, None, "s2"), (2001, "", "s2"), (1999, " \t", "s2"), (None, docs[0][1], "s2"), (2002, "clean", "only one")]
    good, toxic = {d for d in range(0, 150, 2)}, {d for d in range(0, 1150, 3)}
    labels = [(d, int(d in good), int(d in toxic)) for d in good | toxic] + [(0, 0, None), (None, 1, 1), (7777, 1, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 as failed", "2 as quality", "3 as digest", "4 as part")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").selectExpr("*", "5 as failed")
    got = filter_audit.audit_text_filters(table, marks).collect()
    assert len(got) == 600 * 4 and {tuple(r) for r in got} == _step_by_step(docs, good, toxic)
    assert filter_audit.audit_text_filters(table.limit(0), marks).count() == 0
