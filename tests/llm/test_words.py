import tracemalloc

from rosterflow.llm.words import WordCodes


def test_codes_of_many_words_take_no_lasting_memory():
    codes = WordCodes()
    tracemalloc.start()
    for i in range(50):
        codes.of([b"%d" % n for n in range(1000 * i, 1000 * i + 1000)])
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 100_000
