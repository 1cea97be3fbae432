import re
from hashlib import sha256
from io import BytesIO
from random import Random

import pytest
import zstandard

from tenderline.llm.fill_in_middle import (
    InfillingConfig,
    compute_digests,
    build_infilling_examples,
)
from tenderline.llm.seekable import (
    FRAME_BYTES,
    Codec,
    SeekableText,
    compress_texts,
    decompress_texts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records

SENTINELS = InfillingConfig().sentinels
SENTINEL_EDGE_CASES = ["<P", "a<S b> <<M <p>", "P><", "holds <M> itself", "<P>"]
TEXTS = [
    *EDGE_CASE_TEXTS * 12,
    *SENTINEL_EDGE_CASES * 12,
    *(generate_text(Random(n_words), n_words) for n_words in range(150)),
]


def reference_example(
    doc_id: int, text: str | None, infilling: InfillingConfig
) -> dict:
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"{infilling.seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)]
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    pre_tag, mid_tag, suf_tag = infilling.sentinels
    lengths = len(prefix), len(middle)
    if (
        not text
        or pre_tag in text
        or mid_tag in text
        or suf_tag in text
        or draws[2] % 100 >= infilling.percent
    ):
        form = "plain"
        output = text
        lengths = (None, None)
    elif draws[3] % 100 < infilling.spm_percent:
        form = "spm"
        output = suf_tag + suffix + pre_tag + prefix + mid_tag + middle
    else:
        form = "psm"
        output = pre_tag + prefix + suf_tag + suffix + mid_tag + middle
    return {
        "doc_id": doc_id,
        "n_units": len(units),
        "form": form,
        **dict(zip(["prefix_chars", "middle_chars"], lengths)),
        "output_sha256": sha256(output.encode()).hexdigest(),
        "restored_sha256": sha256(text.encode()).hexdigest(),
        "text": output,
    }


def collect_examples(docs, infilling: InfillingConfig, frame_bytes: int) -> list[dict]:
    examples = build_infilling_examples(
        compress_texts(docs, infilling.sentinels, frame_bytes), infilling
    )
    decompressed = collect_by_doc_id(decompress_texts(examples))
    return [
        row | decompressed[row["doc_id"]]
        for row in collect_records(
            compute_digests(examples, infilling).orderBy("doc_id")
        )
    ]


@pytest.mark.parametrize(
    "frame_bytes, infilling",
    [
        (4, InfillingConfig()),
        (FRAME_BYTES, InfillingConfig()),
        (61, InfillingConfig(7, 100, 50, ("‹pre›", "‹mid›", "‹suf›"))),
    ],
)
def test_examples_match_uncompressed_reference(spark, frame_bytes, infilling):
    actual = collect_examples(
        with_conflicting_columns(documents(spark, TEXTS)).repartition(3),
        infilling,
        frame_bytes,
    )
    assert actual == [
        reference_example(doc_id, text, infilling) for doc_id, text in enumerate(TEXTS)
    ]
    assert {row["form"] for row in actual} == {"plain", "psm", "spm"}


def test_very_long_texts_and_units(spark):
    texts = [
        generate_text(Random(0), 200_000),
        "a" * 10**6 + " " + "b" * 10**6,
        "漢🙂" * 200_000,
        " " * 10**6,
    ]
    infilling = InfillingConfig(percent=100)
    actual = collect_examples(documents(spark, texts), infilling, FRAME_BYTES)
    assert actual == [
        reference_example(doc_id, text, infilling) for doc_id, text in enumerate(texts)
    ]


def test_split_decompresses_one_frame_and_yields_a_valid_zstandard_stream(spark):
    text = generate_text(Random(1), 5000)
    (row,) = collect_records(compress_texts(documents(spark, [text]), frame_bytes=256))
    compressed = SeekableText(row["frames"], row["units"], row["chars"])
    codec = Codec()
    frames_read = []
    codec.decompress = lambda frame: frames_read.append(frame) or zstandard.decompress(
        frame
    )
    prefix, suffix = compressed.split(4000, codec)
    assert (
        len(frames_read) == 1
        and len(set(compressed.frames) - {*prefix.frames, *suffix.frames}) <= 1
    )

    stream = BytesIO(b"".join(prefix.frames))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .read()
        .decode()
    )
    assert (
        decompressed
        == "".join(re.findall("[A-Za-z]+|[^A-Za-z]", text)[:4000])
        == text[: prefix.chars[-1]]
    )


def test_handles_null_ids_duplicate_rows_and_invalid_utf8(spark):
    # The last text is corrupted on purpose.
    rows = "(NULL, 'a b'), (-5, 'c d e'), (-5, 'c d e'), (9, string(X'61FF'))"
    docs = spark.sql(f"VALUES {rows} docs (doc_id, text)")
    examples = build_infilling_examples(
        compress_texts(docs, SENTINELS), InfillingConfig(percent=100)
    )
    null_id_row, first, second, corrupted_row = collect_records(
        compute_digests(examples).orderBy("doc_id")
    )
    assert (null_id_row["form"], null_id_row["n_units"]) == ("plain", 3)
    assert (
        first == second
        and first.items()
        <= reference_example(-5, "c d e", InfillingConfig(percent=100)).items()
    )
    assert corrupted_row["restored_sha256"] == sha256("a�".encode()).hexdigest()


def test_rejects_sentinels_not_checked_during_compression(spark):
    with pytest.raises(Exception, match="without looking for these sentinels"):
        build_infilling_examples(
            compress_texts(documents(spark, ["some <P> text"]))
        ).collect()


def test_empty_table(spark):
    assert (
        compute_digests(
            build_infilling_examples(compress_texts(documents(spark, []), SENTINELS))
        ).collect()
        == []
    )
