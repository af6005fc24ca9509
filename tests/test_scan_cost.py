"""Check that rows without PII are cheap to scan and fast paths miss no matches. Names and numbers are synthetic."""

import random
import re

from pyspark.sql import functions as F
from callfloor.functions.text import WHITE_SPACE, identity_key
from callfloor.operators.core.joins import BROADCAST_SETTING, split_by_bloom_filter
from tests.support import make_df, session_settings, values


def make_text_df(spark, texts):
    return make_df(spark, "id int, text string", enumerate(texts))


def test_bloom_filter_split_preserves_all_rows_with_few_false_positives(spark):
    facts_df = spark.range(20_000).withColumn("hash", F.xxhash64("id"))
    with session_settings(spark, {BROADCAST_SETTING: 32_768}):
        candidate_ids, unmatched_ids = (
            values(df, "id")
            for df in split_by_bloom_filter(
                facts_df, facts_df.filter("id < 2000"), "hash"
            )
        )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert min(unmatched_ids) >= 2000 and len(candidate_ids) < 2400


def test_identity_key_skips_normalization_only_for_canonical_ids(spark):
    texts = [f"KH{chr(code)}" for code in range(128)]
    keys_df = make_text_df(spark, texts).withColumn("key", identity_key("text"))
    assert values(keys_df, "key", order="id") == [
        text.strip(WHITE_SPACE).upper() for text in texts
    ]
