"""How batches are cut up for the code that runs inside tasks."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from covercount.llm.tasks import iter_slices


@given(st.lists(st.none() | st.integers(0, 3000)))
def test_slices_cover_all_rows_and_are_bounded_in_bytes_and_in_rows(lengths):
    texts = [None if length is None else "x" * length for length in lengths]
    parts = [texts[rows] for rows in iter_slices(pa.array(texts, pa.string()), 1024)]
    assert [text for part in parts for text in part] == texts
    assert all(0 < len(part) <= 4 for part in parts)
    assert all(sum(len(text or "") for text in part[:-1]) < 1024 for part in parts)
