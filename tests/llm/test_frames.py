from __future__ import annotations

import pyarrow as pa
import pytest

from ledgerspark.llm.frames import (
    SMALL_BATCH_CONF,
    map_batches,
    small_batches,
    use_small_batches,
)


def test_small_batches_limit_size_without_truncating_text(spark):
    def compute_batch_sizes(batches):
        return (
            pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})
            for batch in batches
        )

    session = spark.newSession()
    use_small_batches(session)
    texts = session.range(0, 200, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) as text"
    )
    batch_sizes = [
        row.size
        for row in map_batches(texts, compute_batch_sizes, "size long").collect()
    ]
    assert sum(batch_sizes) == 20_000_000 and max(batch_sizes) < 5_000_000


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    session.conf.set(conf_key, "77")
    use_small_batches(session)
    assert session.conf.get(conf_key) == "77"


def test_context_manager_restores_session_conf_on_error(spark):
    session, (unset_key, preset_key) = spark.newSession(), SMALL_BATCH_CONF
    session.conf.set(preset_key, "77")
    with pytest.raises(InterruptedError), small_batches(session):
        assert (session.conf.get(unset_key), session.conf.get(preset_key)) == (
            SMALL_BATCH_CONF[unset_key],
            "77",
        )
        raise InterruptedError
    assert (session.conf.get(unset_key, None), session.conf.get(preset_key)) == (
        None,
        "77",
    )
