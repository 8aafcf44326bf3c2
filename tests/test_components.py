"""Connected components of links between nodes."""

from __future__ import annotations

import random
import re

from dnstally.operators.components import connected_components


def test_a_shuffled_chain_settles_in_few_rounds(spark):
    names = [f"n{i:05d}" for i in range(2000)]
    random.Random(5).shuffle(names)
    links = list(zip(names, names[1:])) + [("pair-a", "pair-b"), ("pair-b", "pair-a"), ("alone", "alone"), ("alone", None)]
    found, rounds = connected_components(spark.createDataFrame(links, "a string, b string"))
    got = {r["node"]: r["component"] for r in found.collect()}
    assert got == {**{n: "n00000" for n in names}, "pair-a": "pair-a", "pair-b": "pair-a"}
    assert rounds < 20


def test_no_links_give_no_components(spark):
    found, rounds = connected_components(spark.createDataFrame([], "a bigint, b bigint"))
    assert found.columns == ["node", "component"] and found.isEmpty() and rounds == 0


def test_size_guesses_do_not_grow_with_the_rounds(spark, capsys):
    links = spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    found, rounds = connected_components(links)
    found.explain(mode="cost")
    guesses = [float(n) for n in re.findall(r"sizeInBytes=([0-9.E+]+)", capsys.readouterr().out)]
    assert rounds > 4 and guesses and max(guesses) < 1e100
