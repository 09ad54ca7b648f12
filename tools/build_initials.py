"""Build the pinyin-initial table shipped in rosterflow/functions/pinyin_initials.tsv.

The table maps every CJK ideograph that ICU can read to the first
letter of its Hanyu Pinyin reading, as given by ICU's ``Han-Latin`` and
``Latin-ASCII`` transforms (ICU4J ships with Spark). It is generated once at
build time so that the library itself needs no JVM access: at run time the
table is applied with Spark's built-in ``translate``.

Usage: python tools/build_initials.py rosterflow/functions/pinyin_initials.tsv
"""

from __future__ import annotations

import sys
from collections import defaultdict

from pyspark.sql import SparkSession

#: Unified ideographs, their extensions A to H, and compatibility ideographs.
HAN_BLOCKS = ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF))


def main(out_path: str) -> None:
    spark = (
        SparkSession.builder.master("local[1]")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    jvm = spark.sparkContext._jvm
    transform = jvm.com.ibm.icu.text.Transliterator.getInstance("Han-Latin; Latin-ASCII")
    by_letter: dict[str, list[str]] = defaultdict(list)
    chars = [chr(cp) for first, last in HAN_BLOCKS for cp in range(first, last + 1)]
    block = 2000
    for i in range(0, len(chars), block):
        part = chars[i : i + block]
        # One transliteration call per block; readings come back space-separated.
        latin = transform.transliterate(" ".join(part)).split(" ")
        if len(latin) != len(part):
            latin = [transform.transliterate(c) for c in part]
        for ch, reading in zip(part, latin):
            first = reading[:1].upper()
            if "A" <= first <= "Z":
                by_letter[first].append(ch)
    spark.stop()
    with open(out_path, "w", encoding="utf-8") as fh:
        fh.write("# First pinyin letter of CJK ideographs, from ICU Han-Latin.\n")
        fh.write("# ICU data: Copyright Unicode, Inc. and others, Unicode License (see ICU4J).\n")
        for letter in sorted(by_letter):
            fh.write(f"{letter}\t{''.join(by_letter[letter])}\n")


if __name__ == "__main__":
    main(sys.argv[1])
