import pyarrow as pa

from lumen.llm.suffix_tree import _slices


def test_slices_are_bounded_by_text_not_by_rows():
    # Made-up texts: short ones, one longer than a slice, a missing one.
    texts = ["ab" * 20] * 50 + ["x" * 5000, None, ""] + ["c" * 300] * 9
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    parts = [part.column("text").to_pylist() for part in _slices([batch, batch.slice(0, 0)], 1000)]
    assert [text for part in parts for text in part] == texts
    assert all(sum(len(text or "") for text in part[1:]) < 1000 for part in parts)
