import random

from tests.llm.corpus import table
from tonemill.llm.components import EDGE_SCHEMA, connected_components
from tonemill.session import session_settings


def test_finds_long_chain_and_large_star_components_across_partitions(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1500)),
        (7000, 7001),
        (7001, 7000),
        (9, 9),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = dict(connected_components(table(spark, edges, EDGE_SCHEMA)).collect())
    star = dict.fromkeys([5000, *range(1000, 1500)], 1000)
    assert actual == dict.fromkeys(chain, -100) | star | {7000: 7000, 7001: 7000}
