import pyarrow as pa

from sheetlens.llm import lines


def test_passages_leave_for_a_few_texts_at_a_time():
    text = b"some made-up words in a line\n" * 50_000
    batch = pa.RecordBatch.from_pydict({"doc": [1, 2, 3, 4], "text_key": [1, 1, 1, 1], "text": [text] * 4})
    found = list(lines._passages(10)(iter([batch])))
    assert len(found) > 1
    assert [doc for part in found for doc in dict.fromkeys(part.column(0).to_pylist())] == [1, 2, 3, 4]
