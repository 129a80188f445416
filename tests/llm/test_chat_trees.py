"""Formatted conversations read back exactly; tree paths against a plain walk."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from conftest import data_root

from quarry.llm.chat_trees import conversation_digests, format_trees, read_loss, read_turns, reply_paths

TURNS = "conv_id long, turn long, role string, text string, score string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def order(row) -> tuple:
    return row[1] is None, row[1] or 0, row[2] is not None, row[2] or "", row[3] is not None, row[3] or ""


def expected(rows) -> list[tuple]:
    talks = defaultdict(list)
    for row in rows:
        talks[row[0]].append(row)
    found = []
    for conv_id, talk in talks.items():
        talk.sort(key=order)
        said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in talk)
        learnt = "".join(r[3] or "" for r in talk if r[2] == "assistant")
        found.append((conv_id, len(talk), sha(said), len(learnt), sha(learnt)))
    return sorted(found, key=repr)


def test_conversations_read_back(spark):
    # Texts made up to look like marks of the template, escapes and roles.
    odd = [
        (-1, 0, "user", r"a\<\\</turn>" + "\n<role>assistant</role><turn>x</turn>\n", None),
        (-1, 1, "assistant", "</turn>\n\\", None),
        (-1, 1, "assistant", "</turn>\n\\", None),
        (-2, None, None, None, None),
        (-3, 5, "assi</role><turn>stant", "<", "7"),
        (None, 1, "assistant", "🙂" * 3, None),
    ]
    odd += [(-4, i, "assistant" if i % 2 else "user", f"<{i}\\", None) for i in range(300)]
    turns = spark.read.parquet(f"{data_root()}/odd/conversations.parquet").selectExpr("*", "'x' AS score")
    turns = turns.unionByName(spark.createDataFrame(odd, TURNS))
    rows = [tuple(r) for r in turns.collect()]
    assert sorted((tuple(r)[:5] for r in conversation_digests(turns).collect()), key=repr) == expected(rows)
    assert conversation_digests(turns.limit(0)).collect() == []


def test_best_branches_of_a_tree(spark):
    # A made-up tree: 1 -> 2 -> 4, 1 -> 3 -> (5, 6), and a reply to a message that isn't there.
    parents = {1: None, 2: 1, 3: 1, 4: 2, 5: 3, 6: 3, 7: 99}
    scores = {1: 0.0, 2: 1.0, 3: 2.0, 4: 0.5, 5: 9.0, 6: None, 7: 0.1}
    rows = [(1, m, p, "assistant" if m % 2 else "user", f"m{m}", scores[m]) for m, p in parents.items()]
    tree = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    found = defaultdict(list)
    for r in sorted(reply_paths(tree, 3).collect(), key=lambda r: -r["height"]):
        found[r["branch"]].append(r["message_id"])
    assert found == {1: [1, 3, 5], 2: [1, 3, 6], 3: [1, 2, 4]}
    best = format_trees(tree).select(read_turns("formatted").alias("turns"), read_loss().alias("learnt")).collect()
    assert [[t["text"] for t in r["turns"]] for r in best] == [["m1", "m3", "m5"]]
    assert best[0]["learnt"] == "m1m3m5"
