"""The strict scoring stream and the classifiers of single games."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from opinionflow.operators.group_models import fit_groups
from opinionflow.plans.common import materialized_in


def test_term_counts_are_moved_once_however_many_steps_a_fit_takes(spark, scratch):
    draw = random.Random(8)  # reviews made up for the test; the votes of game 3 all agree
    reviews_of = {1: 60, 2: 25, 3: 10, 4: 2}
    made_up = [(game, 100 * game + k, " ".join(draw.choices(["good", "bad", "fun", "slow", "game", "the", "a"], k=k % 9 + 1)),
                1 if game == 3 else k % 2) for game, n in reviews_of.items() for k in range(n)]
    rows = spark.createDataFrame(made_up, "group long, row long, text string, positive int")

    def fit(name: str, **options) -> tuple[dict, dict, int]:
        tables = []

        def stored(table, table_name):
            tables.append(materialized_in(os.path.join(scratch, name))(table, table_name))
            return tables[-1]

        margins, weights = fit_groups(rows, stored, **options)
        return ({r["row"]: r["margin"] for r in margins.collect()},
                {(r["group"], r["bucket"]): r["weight"] for r in weights.collect()}, len(tables))

    margins, weights, n_tables = fit("ten-steps")
    assert margins.keys() == {row for game, row, _, _ in made_up if game != 3}
    assert n_tables == fit("one-step", max_iter=1)[2]
    # Groups too large for one task get the same classifiers.
    spread_margins, spread_weights, _ = fit("spread", most_in_a_task=0)
    assert margins.keys() == spread_margins.keys() and weights.keys() == spread_weights.keys()
    assert all(abs(margin - spread_margins[row]) < 1e-6 for row, margin in margins.items())
    assert all(abs(weight - spread_weights[key]) < 1e-6 for key, weight in weights.items())
