"""Test parcel serialization and multi-hop routing of records to their destination addresses."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridomen.llm.parcels import Route, pack_columns, unpack_columns


@given(
    st.lists(
        st.tuples(*[st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)] * 4),
        max_size=20,
    )
)
@settings(deadline=None)
def test_pack_unpack_round_trips_arbitrary_records(records):
    columns = np.array(records, np.int64).reshape(-1, 4).T
    assert np.array_equal(unpack_columns(pack_columns(columns)), columns)


def test_routing_delivers_every_record_with_bounded_fan_out(spark):
    route = Route(size=23, fan_out=3)
    rng = np.random.default_rng(0)
    addresses = rng.integers(0, 23, (5, 200))
    sent_batches = [
        route.send(sender, row, 200 * sender + np.arange(200))
        for sender, row in enumerate(addresses)
    ]
    assert all(len(batch) <= 3 for batch in sent_batches)
    delivered = route.forward(
        spark.createDataFrame(pa.Table.from_batches(sent_batches))
    ).collect()
    actual = sorted(
        (record, row.address)
        for row in delivered
        for record in unpack_columns(row.payload)[1]
    )
    assert actual == list(enumerate(addresses.ravel()))
