import pytest

from plantlytics.llm.frames import count_text_bytes
from plantlytics.llm.packing import Packing
from tests.llm.corpus import make_documents, prose


def fit_packing(spark, texts):
    docs = make_documents(spark, texts)
    return Packing.fitted_to(docs, count_text_bytes(docs))


def test_dictionary_improves_compression_of_short_unseen_texts(spark):
    packing = fit_packing(spark, [prose(n, 500, vocabulary=300) for n in range(400)])
    unseen = prose("unseen", 50, vocabulary=300).encode()
    assert len(packing.packer()(unseen)) < len(Packing().packer()(unseen))
    assert packing.unpacker()(packing.packer()(unseen)) == unseen


@pytest.mark.parametrize(
    "texts", [[], [None, "", "a"], ["a" * 500_000], ["😀\n" * 3_000]]
)
def test_compression_round_trips_regardless_of_training_corpus(spark, texts):
    packing = fit_packing(spark, texts)
    compress = packing.packer()
    decompress = packing.unpacker()
    assert all(
        decompress(compress(data)) == data
        for data in (b"", b"a" * 999, bytes(range(256)))
    )
