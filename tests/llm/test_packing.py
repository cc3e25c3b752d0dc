import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from backissue.llm.packing import dense_ranks, pack, pack_sorted, unpack, unpack_sorted

INTEGERS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)


@settings(deadline=None)
@given(st.lists(st.lists(INTEGERS)))
def test_pack_round_trips_integer_sequences(sequences):
    flat_values = np.array([value for seq in sequences for value in seq], np.int64)
    values, lengths = unpack(
        pack(flat_values, np.array([len(seq) for seq in sequences], int))
    )
    assert values.tolist() == flat_values.tolist()
    assert lengths.tolist() == [len(seq) for seq in sequences]


@settings(deadline=None)
@given(st.lists(st.lists(st.tuples(INTEGERS, INTEGERS))))
def test_pack_sorted_round_trips_rows_in_any_order(sequences):
    rows = np.array([row for seq in sequences for row in seq], np.int64).reshape(-1, 2)
    packed = pack_sorted(rows, np.array([len(seq) for seq in sequences], int))
    assert unpack_sorted(packed, 2)[0].tolist() == rows.tolist()


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 5)))
def test_dense_ranks_follow_key_order(keys):
    distinct_keys = sorted(set(keys))
    assert dense_ranks(np.array(keys, np.int64)).tolist() == list(
        map(distinct_keys.index, keys)
    )


def test_pack_round_trips_long_sequences():
    rng = np.random.default_rng(1)
    lengths = np.array(
        [0, 1 << 15, 0, 1 << 15, *rng.integers(3, size=200_000), 100_000]
    )
    flat_values = rng.integers(2**62, size=lengths.sum()) >> rng.integers(
        63, size=lengths.sum()
    )
    actual_values, actual_lengths = unpack(pack(flat_values, lengths))
    assert (actual_values == flat_values).all() and (actual_lengths == lengths).all()


def test_small_integers_encode_to_one_byte():
    assert pack(np.array([0, 127, 300])).to_pylist() == [b"\x00\x7f\xac\x02"]
