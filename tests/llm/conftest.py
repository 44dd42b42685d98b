import pytest


@pytest.fixture
def documents(spark):
    """Build a ``documents`` table from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows."""
    def build(rows):
        rows = [(*row, None)[:3] for row in rows]
        return spark.createDataFrame(
            [(i, text, lang, "made up", len(text or ""), 7) for i, text, lang in rows],
            "doc_id long, text string, lang string, source string, n_chars int, key int")
    return build
