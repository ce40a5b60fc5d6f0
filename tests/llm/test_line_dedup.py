"""Test fuzzy line deduplication against brute-force pairwise comparison."""

import itertools
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import line_dedup
from quotemill.llm.edit_distance import edit_distance, may_be_within, within_distance
from quotemill.llm.gram_blocks import draws_needed, compute_ngram_blocks
from quotemill.llm.line_dedup import deduplicate_lines
from quotemill.llm.linking import UnionFind
from quotemill.llm.normalise import normalise_texts
from quotemill.llm.segments import SHORT_LINE_CHARS, max_keyed_length, segment_keys
from quotemill.llm.shared_blocks import find_shared_blocks
from quotemill.llm.simhash import (
    NUM_BLOCKS,
    MIN_EVIDENCE,
    SHORT_LINE_WORDS,
    simhash_blocks,
)
from tests.costs import measured
from tests.llm.support import (
    make_document,
    replace_random_words,
    make_df,
    levenshtein,
    make_documents,
    random_sentence,
    reference_components,
)
from tests.support import assert_rows

BOILERPLATE_LINE = "Subscribe to our weekly newsletter for the latest market prices and harvest reports"


def get_block_sets(lines):
    words = normalise_texts(pa.array(lines)).words()
    blocks, offsets = simhash_blocks(words.hashes(), words.lengths(), words.offsets)
    return [
        set(line_blocks.tolist()) for line_blocks in np.split(blocks, offsets[1:-1])
    ]


def add_typos(rng, line, num_edits, alphabet="abdefgiklmnoprstuvz"):
    """Return ``line`` with synthetic typos: random character insertions, deletions or substitutions."""
    chars = list(line)
    for pos in rng.sample(range(len(line)), num_edits):
        chars[pos] = rng.choice(
            ["", rng.choice(alphabet), rng.choice(alphabet) + chars[pos]]
        )
    return "".join(chars)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("ab字😀", max_size=40), st.text("ab字😀", max_size=40))
def test_edit_distance_matches_reference_levenshtein(left, right):
    assert edit_distance(left, right) == levenshtein(left, right)


def test_within_distance_agrees_with_exact_edit_distance(rng):
    for _ in range(300):
        original = random_sentence(rng, rng.randrange(6, 60))
        edited = replace_random_words(rng, original, rng.randrange(1, 6))
        distance = edit_distance(original, edited)
        assert [
            within_distance(original, edited, distance + delta)
            for delta in (-5, -1, 0, 9)
        ] == [False, False, True, True]


@pytest.mark.parametrize(
    ("length", "changes", "recall"),
    [
        (4, 1, 0.8),
        (6, 1, 0.99),
        (12, 1, 0.9),
        (25, 1, 0.99),
        (25, 2, 0.9),
        (150, 10, 0.95),
        (1000, 1, 1.0),
    ],
)
def test_simhash_blocking_recall_on_lightly_edited_lines(rng, length, changes, recall):
    lines = [random_sentence(rng, length) for _ in range(300)]
    pairs = zip(
        get_block_sets(lines),
        get_block_sets([replace_random_words(rng, line, changes) for line in lines]),
    )
    assert np.mean([bool(left & right) for left, right in pairs]) >= recall


@pytest.mark.parametrize("length", range(3, SHORT_LINE_WORDS + 1))
def test_short_lines_share_block_after_single_word_edit(rng, length):
    word_lists = [random_sentence(rng, length - 1)[:-1].split() for _ in range(200)]
    word_lists = [
        words
        for words in word_lists
        if sum(len(word) + 1 for word in set(words)) >= MIN_EVIDENCE
    ]
    variant_blocks = [
        get_block_sets(
            [
                " ".join([*words[: n % length], word, *words[n % length :]])
                for n, words in enumerate(word_lists)
            ]
        )
        for word in ("", "newsletter", "newsleter")
    ]
    assert word_lists and all(
        omitted & correct & misspelt
        for omitted, correct, misspelt in zip(*variant_blocks)
    )


@pytest.mark.parametrize(
    "line", ["Back to the top of the page", "no no no no no no no"]
)
def test_lines_share_block_after_typo_in_repeated_word(line):
    words = line.split()
    # Generate synthetic typos by reversing one word at a time.
    typos = [
        " ".join([*words[:pos], word[::-1], *words[pos + 1 :]])
        for pos, word in enumerate(words)
    ]
    correct, *misspelt = get_block_sets([line, *typos])
    assert all(correct & blocks for blocks in misspelt)


def test_unrelated_short_lines_share_no_simhash_blocks(rng):
    blocks = get_block_sets(
        [
            random_sentence(rng, rng.randrange(3, SHORT_LINE_WORDS + 1))
            for _ in range(2000)
        ]
    )
    assert len(set().union(*blocks)) == sum(map(len, blocks))


def test_removes_short_boilerplate_with_typo_in_any_word(spark):
    typos = [
        "Subscibe to our newsletter",
        "Subscribe too our newsletter",
        "Subscribe to our newsleter",
    ]
    unique_lines = ["Subscribe to our newsletter", "Subscribe to our podcast"]
    docs = make_df(spark, make_documents([*unique_lines, *typos]))
    assert_rows(
        deduplicate_lines(docs).select("doc_id", "text"),
        enumerate([*unique_lines, "", "", ""]),
    )


@pytest.mark.parametrize("percent", [0, 5, 15, 30, 49, 50, 90])
def test_short_line_shares_segment_key_with_every_similar_line(rng, percent):
    max_edit_ratio = Fraction(percent, 100)
    for _ in range(1500):
        line = "".join(
            rng.choices("abcdefg 字😀", k=rng.randint(1, SHORT_LINE_CHARS + 8))
        )
        num_edits = min(int(len(line) * max_edit_ratio) + rng.randrange(2), len(line))
        shorter, longer = sorted((line, add_typos(rng, line, num_edits)), key=len)
        if (
            0 < len(shorter) <= SHORT_LINE_CHARS
            and edit_distance(shorter, longer) <= len(longer) * max_edit_ratio
        ):
            keys, num_index_keys = segment_keys(shorter, max_edit_ratio)
            assert len(longer) <= max_keyed_length(max_edit_ratio) and set(
                keys[:num_index_keys]
            ) & set(segment_keys(longer, max_edit_ratio)[0])


def test_removes_short_boilerplate_regardless_of_word_overlap(spark):
    # The typos are synthetic test data.
    near_duplicates = {
        "All rights reserved": "All rights reservd",
        "Copyright 2023": "Copyright 2024",
        "Page 1 of 10": "Page 2 of 10",
        "Subscribe to our newsletter": "Subscribe to our news letter",
        "Contact": "Contct",
        "农产品批发价格": "农产品批发价钱",
    }
    unique_lines = [*near_duplicates, "Page 1", "Page 2"]
    docs = make_df(spark, make_documents([*unique_lines, *near_duplicates.values()]))
    assert_rows(
        deduplicate_lines(docs).filter("text <> ''").select("doc_id", "text"),
        enumerate(unique_lines),
    )


@pytest.mark.parametrize("percent", [5, 15, 30])
@pytest.mark.parametrize("length", [12, 60, 150])
def test_ngram_blocking_recall_at_edit_threshold(rng, length, percent):
    max_edit_ratio = Fraction(percent, 100)
    lines = [random_sentence(rng, length) for _ in range(500)]
    near_duplicates = [
        add_typos(rng, line, int(len(line) * max_edit_ratio)) for line in lines
    ]
    original_blocks, duplicate_blocks = (
        compute_ngram_blocks(texts, max_edit_ratio, draws_needed(max_edit_ratio))
        for texts in (lines, near_duplicates)
    )
    assert (original_blocks == duplicate_blocks).any(axis=1).mean() >= 0.9


def test_unrelated_lines_share_no_ngram_blocks(rng):
    max_edit_ratio = Fraction(15, 100)
    blocks = compute_ngram_blocks(
        [random_sentence(rng, length) for length in (12, 60, 150) * 200],
        max_edit_ratio,
        draws_needed(max_edit_ratio),
    )
    assert len(np.unique(blocks)) == blocks.size


def test_removes_long_near_duplicates_with_many_typos(spark, rng):
    lines = [random_sentence(rng, length) for length in (15, 60, 150) * 10]
    docs = make_df(
        spark,
        make_documents(
            [*lines, *(add_typos(rng, line, len(line) // 12) for line in lines)]
        ),
    )
    assert_rows(
        deduplicate_lines(docs).filter("text <> ''").select("doc_id", "text"),
        enumerate(lines),
    )


def test_removes_near_duplicates_after_many_exact_duplicates_in_same_partition(spark):
    docs = make_df(
        spark,
        make_documents(
            [BOILERPLATE_LINE] * 30
            + [BOILERPLATE_LINE.replace("latest", "lastest")] * 2
        ),
    ).coalesce(1)
    assert_rows(
        deduplicate_lines(docs).filter("text <> ''").select("doc_id", "text"),
        [(0, BOILERPLATE_LINE)],
    )


def test_unrelated_lines_share_no_simhash_blocks(rng):
    vocabulary = random_sentence(rng, 100).split()
    same_vocabulary_lines = [
        " ".join(rng.choices(vocabulary, k=5000)) for _ in range(20)
    ]
    blocks = get_block_sets(
        [random_sentence(rng, 60) for _ in range(2000)] + same_vocabulary_lines
    )
    assert len(set().union(*blocks)) == len(blocks) * NUM_BLOCKS


def test_deduplicate_lines_handles_edge_cases(spark):
    chinese = "欢迎订阅本站的每周农产品批发价格行情简报以及各地收成情况报告"
    rows = [
        make_document(
            7, f"{BOILERPLATE_LINE.upper()}!\n\n---\nOwn words of the seventh.\nThanks"
        ),
        make_document(
            3,
            f"Own words of the third.\n{BOILERPLATE_LINE}\n\n---\n{BOILERPLATE_LINE}\nthanks.\n{chinese}",
        ),
        make_document(
            8,
            f"{BOILERPLATE_LINE.replace('latest', 'lastest')}\n{chinese.replace('周', '日')}",
        ),
        make_document(9, " ".join(reversed(BOILERPLATE_LINE.split()))),
        make_document(None, f"{BOILERPLATE_LINE}\nOwn words without an id."),
        *[make_document(10, "Sent twice.")] * 2,
        make_document(10, "Sent twice.\nAnd once more."),
        make_document(11, None),
    ]
    deduplicated = deduplicate_lines(make_df(spark, rows)).collect()
    assert {
        row.doc_id: (row.text, row.n_removed_lines)
        for row in deduplicated
        if row.doc_id != 10
    } == {
        3: (
            f"Own words of the third.\n{BOILERPLATE_LINE}\n\n---\nthanks.\n{chinese}",
            1,
        ),
        7: ("\n---\nOwn words of the seventh.", 2),
        8: ("", 2),
        9: (rows[3]["text"], 0),
        None: ("Own words without an id.", 1),
        11: (None, 0),
    }
    lines = [
        line
        for row in deduplicated
        if row.doc_id == 10
        for line in row.text.splitlines()
    ]
    assert sorted(lines) == ["And once more.", "Sent twice."]
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in deduplicated
    )


@pytest.mark.parametrize(
    ("session", "tile_items"), [("spark", 256), ("spark_without_broadcasts", 3)]
)
def test_keeps_one_line_per_connected_component(request, rng, session, tile_items):
    lines = [random_sentence(rng, rng.randrange(8, 30))[:-1] for _ in range(12)]
    for _ in range(170):
        lines.append(replace_random_words(rng, rng.choice(lines), rng.randrange(4)))
    rng.shuffle(lines)
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(lines)), 2)
        if 100 * edit_distance(lines[a], lines[b])
        <= 15 * max(len(lines[a]), len(lines[b]))
    ]
    component_ids = reference_components(range(len(lines)), edges)
    pages = [range(start, start + 7) for start in range(0, len(lines), 7)]
    docs = make_df(
        request.getfixturevalue(session),
        make_documents("\n".join(lines[i] for i in page) for page in pages),
    )
    expected = enumerate(
        "\n".join(lines[i] for i in page if component_ids[i] == i) for page in pages
    )
    assert_rows(
        deduplicate_lines(docs, tile_items=tile_items).select("doc_id", "text"),
        expected,
    )


def test_shuffle_size_is_under_nine_bytes_per_block(spark, rng):
    max_edit_ratio = Fraction(15, 100)
    lines = [random_sentence(rng, 30) for _ in range(3000)]

    def fingerprint(column):
        blocks = compute_ngram_blocks(column.to_pylist(), max_edit_ratio, range(12))
        return blocks.ravel(), np.arange(len(blocks) + 1) * 48

    lines_df = spark.createDataFrame(
        [*enumerate(lines), (1 << 40, lines[7])], "line_id long, line string"
    )
    with measured(spark) as metrics:
        assert_rows(
            find_shared_blocks(lines_df, 3001, fingerprint, max_edit_ratio).select(
                "line_id"
            ),
            [(7,), (1 << 40,)],
        )
    assert metrics.shuffled_bytes < 3001 * 48 * 9


def test_shared_blocks_require_lengths_within_edit_threshold(spark):
    def block_by_first_char(column):
        return np.array([ord(line[0]) for line in column.to_pylist()]), np.arange(
            len(column) + 1
        )

    lengths = [*range(41, 400), 60_000, 70_000]
    similar_lines = [
        chr(256 + i) * size
        for i, n in enumerate(lengths)
        for size in (n, n - n * 15 // 100)
    ]
    lines_df = spark.createDataFrame(
        list(enumerate([*similar_lines, "a" * 100, "a" * 150])),
        "line_id long, line string",
    )
    shared_df = find_shared_blocks(
        lines_df, len(similar_lines), block_by_first_char, Fraction(15, 100)
    )
    assert_rows(shared_df.select("line_id"), [(i,) for i in range(len(similar_lines))])


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab 字😀", max_size=60), min_size=2, max_size=5),
    st.integers(0, 20),
)
def test_prefilter_has_no_false_negatives(lines, max_distance):
    *candidates, line = sorted(lines, key=len)
    for candidate, passes in zip(
        candidates, may_be_within(line, candidates, max_distance), strict=True
    ):
        assert passes or levenshtein(line, candidate) > max_distance


def test_prefilter_keeps_lines_at_threshold_and_rejects_unrelated_lines(rng):
    for _ in range(100):
        prefix = random_sentence(rng, 12)
        suffix = random_sentence(rng, 80)
        near_duplicate, line = sorted(
            (prefix + suffix, add_typos(rng, prefix, 30) + suffix), key=len
        )
        candidates = [
            random_sentence(rng, 150)[: len(near_duplicate)],
            near_duplicate,
            random_sentence(rng, 150)[: len(line)],
        ]
        assert may_be_within(
            line, candidates, edit_distance(line, near_duplicate)
        ).tolist() == [False, True, False]


def test_chunked_tile_search_finds_all_duplicates(spark, rng, monkeypatch):
    monkeypatch.setattr(line_dedup, "_MIN_SHUFFLED_CHARS", 1)
    lines = [random_sentence(rng, 40) for _ in range(20)]
    docs = make_df(
        spark,
        make_documents([*lines, *(add_typos(rng, line, 8) for line in lines * 2)]),
    )
    assert_rows(
        deduplicate_lines(docs).filter("text <> ''").select("doc_id", "text"),
        enumerate(lines),
    )


def build_tile_members(*tiles):
    """Build a record batch with one row per line of each tile, all sharing the same cell and block."""
    common_fields = {
        "cell": 1 << 40,
        "blocks": [(1 << 40) + 1],
        "stored": True,
        "probing": True,
    }
    members = [
        {"tile": tile, "line": line, "size": len(line)}
        for tile, lines in enumerate(tiles)
        for line in lines
    ]
    return pa.RecordBatch.from_pylist([member | common_fields for member in members])


def find_tile_edges(members):
    union_find = UnionFind(list(range(len(members))))
    line_dedup._link_similar_lines(members, union_find, Fraction(15, 100))
    return sorted(union_find.edges())


def test_block_collisions_skip_pairwise_alignment(rng, monkeypatch):
    aligned_pairs = []
    original_align = line_dedup.is_plainly_within
    monkeypatch.setattr(
        line_dedup,
        "is_plainly_within",
        lambda *pair: aligned_pairs.append(pair) or original_align(*pair),
    )
    lines = [random_sentence(rng, 100) for _ in range(200)]
    assert find_tile_edges(
        build_tile_members([*lines, add_typos(rng, lines[7], len(lines[7]) // 8)])
    ) == [(200, 7)]
    assert len(aligned_pairs) < 5


def test_batched_tile_search_matches_brute_force_components_per_tile(rng):
    tiles = [[random_sentence(rng, length)] for length in (3, 3, 8, 20, 40)]
    for lines in tiles:
        for _ in range(25):
            line = rng.choice(lines)
            lines.append(add_typos(rng, line, len(line) // rng.randrange(5, 9)))
    tiles.append(tiles[-1][:1])
    members = [(tile, line) for tile, lines in enumerate(tiles) for line in lines]
    edges = [
        (a, b)
        for (a, (tile, line)), (b, (other_tile, other_line)) in itertools.combinations(
            enumerate(members), 2
        )
        if tile == other_tile
        and 100 * edit_distance(line, other_line)
        <= 15 * max(len(line), len(other_line))
    ]
    component_ids = reference_components(range(len(members)), edges)
    assert find_tile_edges(build_tile_members(*tiles)) == [
        (n, component_ids[n]) for n in range(len(members)) if component_ids[n] != n
    ]


def test_only_very_long_near_duplicates_use_pairwise_alignment(rng, monkeypatch):
    aligned_pairs = []
    original_align = line_dedup.is_plainly_within
    monkeypatch.setattr(
        line_dedup,
        "is_plainly_within",
        lambda *pair: aligned_pairs.append(pair) or original_align(*pair),
    )
    lines = [random_sentence(rng, length) for length in [*range(10, 150, 5), 300, 900]]
    tiles = [[line, add_typos(rng, line, len(line) // 8)] for line in lines]
    assert find_tile_edges(build_tile_members(*tiles)) == [
        (2 * i + 1, 2 * i) for i in range(len(lines))
    ]
    assert len(aligned_pairs) == 2


def test_shuffle_size_is_under_seven_bytes_per_block_when_fully_packed(spark):
    def fingerprint(column):
        values = np.array(column.to_pylist(), np.int64)
        return (values[:, None] * 48 + np.arange(48)).ravel(), np.arange(
            len(values) + 1
        ) * 48

    lines_df = spark.range(0, 30_001, 1, 1).selectExpr(
        "id AS line_id", "string(id % 30000) AS line"
    )
    with measured(spark) as metrics:
        assert_rows(
            find_shared_blocks(lines_df, 30_001, fingerprint, Fraction(15, 100)).select(
                "line_id"
            ),
            [(0,), (30_000,)],
        )
    assert metrics.shuffled_bytes < 30_001 * 48 * 7


def test_skewed_block_limits_shuffle_to_lines_of_similar_length(
    spark, rng, monkeypatch
):
    def assign_same_block(column):
        return np.ones(len(column), np.uint64), np.arange(len(column) + 1)

    monkeypatch.setattr(line_dedup, "_word_blocks", assign_same_block)
    monkeypatch.setattr(line_dedup, "draws_needed", lambda max_edit_ratio: range(0))
    lines = [
        "".join(rng.choices("abdefgiklmnoprstuvz", k=int(60 * 1.02**step)))
        for step in range(200)
    ]
    docs = make_df(
        spark,
        make_documents([*lines, *(line[len(line) * 15 // 100 :] for line in lines)]),
    )
    with measured(spark) as metrics:
        deduplicated_df = deduplicate_lines(docs, tile_items=8).filter("text <> ''")
        assert_rows(deduplicated_df.select("doc_id", "text"), enumerate(lines))
    assert metrics.shuffled_rows < 25_000
