"""Series and comparison operators on small made-up rows with results worked out by hand."""

from datetime import datetime

from panelspark.operators import comparison

CLEAN = "entity_id string, metric_id string, period int, value double"


def _rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_rank_correlation_with_ties(spark):
    wealth, metric = [1.0, 2.0, 3.0], {"UP": [5.0, 6.0, 7.0], "DOWN": [3.0, 2.0, 1.0], "FLAT": [1.0, 1.0, 1.0], "TIED": [1.0, 1.0, 2.0]}
    rows = [(e, m, 2020, v) for m, values in {"GDP.PER.CAP.CALC": wealth, **metric}.items() for e, v in zip("ABC", values, strict=True)]
    found = {r.metric_id: (r.entities, r.rank_corr) for r in comparison.wealth_links(spark.createDataFrame(rows, CLEAN)).collect()}
    assert found == {"UP": (3, 1.0), "DOWN": (3, -1.0), "FLAT": (3, None), "TIED": (3, 0.866025)}


def test_peers_share_half_of_an_entitys_metrics(spark):
    rows = [("A", "M", 2020, 1.0), ("B", "M", 2020, 2.0), ("C", "M", 2020, 9.0), ("C", "M", 2019, 0.0)]
    rows += [("C", m, 2020, 1.0) for m in ("N", "O")]  # C shares one of its three metrics with the others
    found = comparison.entity_peers(spark.createDataFrame(rows, CLEAN))
    assert _rows(found, "entity_id", "position", "peer_id", "shared", "distance") == [
        ("A", 1, "B", 1, 0.333333), ("A", 2, "C", 1, 0.666667), ("B", 1, "A", 1, 0.333333), ("B", 2, "C", 1, 0.333333),
    ]
