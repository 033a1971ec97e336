"""The quick test that keeps rows without a partner out of a join's shuffle."""

import numpy as np

from searchlens.llm.storage import FILTER_BITS, may_have


def test_only_hashes_of_the_table_pass(spark):
    random = np.random.default_rng(3)
    own, others = random.integers(-1 << 63, (1 << 63) - 1, (2, 2000))
    own[:4] = 0, -1, FILTER_BITS - 1, 1 << 15
    test = may_have(spark.createDataFrame([(h,) for h in own.tolist()], "node long"), "node")
    assert test(own).all()
    assert test(others).mean() < 0.01


def test_an_empty_table_has_nothing(spark):
    assert not may_have(spark.createDataFrame([], "node long"), "node")(np.arange(-9, 9)).any()
