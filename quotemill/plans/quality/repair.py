"""Recovery of quotes from malformed lines, using the valid lines as reference data.

A malformed line is split into records in every way its separators allow. Each record is anchored on
a known product at the start and on a token span that matches a known place (market, province, city).
The tokens in between are the price and the extra field, and any trailing tokens are a remark, however
many there are. The parse that matches the most text is selected. Names are compared by their
normalized forms (``bare_form``), so matching does not depend on where a name was split.

A missing province or city is filled in from the market. A missing product or market is never inferred,
and a missing price stays null.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.names import (
    PROVINCE_SUFFIX,
    bare_form,
    normalize_name,
    normalize_province,
)
from quotemill.functions.prices import parse_price
from quotemill.operators.joins import Lookup, split_join, repartition_by_key
from quotemill.operators.ranking import most_frequent, top_n_per_group
from quotemill.sources.lines import (
    province_source,
    read_province_lines,
    read_quote_lines,
)
from quotemill.sources.parsing import (
    QUOTE_FIELDS,
    has_all_fields,
    get_token,
    with_tokens,
)
from quotemill.workspace import materialize, materialize_and_measure

_PLACE_FIELDS = ("market", "province", "city")
_RECORD_KEY = ["line_key", "cutting", "part"]
# Tokens between the product and the place in a well-formed record: the price and the extra field.
_EXPECTED_MIDDLE_TOKENS = 2
# A partial place resolves to a market only if that market has at least this share of the matching lines.
_MIN_PLACE_SHARE = 0.95
_NONSTANDARD_SEPARATORS = ",;|\N{IDEOGRAPHIC SPACE}"


def repair_lines(lines: DataFrame, province_lines: DataFrame) -> DataFrame:
    """Return one row per recovered quote: ``line_id``, its ``part`` of the line, the six fields and ``faults``.

    Valid and unrecoverable lines produce no rows. Duplicate lines share a single repair.
    """
    validated = _tokenize_and_validate(lines, province_lines)
    name_cols = [
        get_token(field).alias(field) for field in ("product", "market", "province")
    ]
    city = F.when(has_all_fields(), get_token("city")).alias("city")
    name_counts, max_lengths = materialize_and_measure(
        validated.filter("starts_well").groupBy(*name_cols, city).count(),
        product=F.coalesce(F.max(F.length("product")), F.lit(1)),
        place=F.coalesce(F.max(F.length(F.concat_ws("", *_PLACE_FIELDS))), F.lit(1)),
    )
    invalid = validated.filter(~(F.col("starts_well") & has_all_fields()))
    malformed = materialize(
        invalid.select("line_id", F.xxhash64("line").alias("line_key"), "line")
    )
    records = materialize(
        _split_into_records(
            repartition_by_key(malformed.drop("line_id").distinct(), "line_key")
        )
    )

    product_candidates = materialize(
        _find_product_candidates(
            records, _build_product_lookup(name_counts), max_lengths["product"]
        )
    )
    matched_records = repartition_by_key(
        records.join(product_candidates, _RECORD_KEY, "left_semi"), *_RECORD_KEY
    )
    place_candidates = _find_place_candidates(
        matched_records, _build_place_lookup(name_counts), max_lengths["place"]
    )
    repaired = Lookup.of(
        _to_repaired_quotes(
            _select_best_parses(product_candidates, place_candidates).join(
                records, _RECORD_KEY
            )
        ),
        ["line_key"],
    )
    return repaired.join(malformed.drop("line")).select(
        "line_id", "part", *QUOTE_FIELDS, "faults"
    )


def _tokenize_and_validate(lines: DataFrame, province_lines: DataFrame) -> DataFrame:
    """Add ``tokens`` and ``starts_well``, true if a product, a price and a listed province are in position."""
    name = normalize_province(
        F.regexp_extract("line", "[^\\s\N{IDEOGRAPHIC SPACE}]+", 0)
    )
    spellings = province_lines.filter(name != "").select(
        F.explode(F.array(name, F.concat(name, F.lit(PROVINCE_SUFFIX)))).alias(
            "province"
        ),
        F.lit(True).alias("is_listed"),
    )
    tokenized = with_tokens(lines).withColumn(
        "province", F.lower(get_token("province"))
    )
    has_valid_prefix = (
        F.col("is_listed").isNotNull()
        & (get_token("product") != "")
        & parse_price(get_token("price")).isNotNull()
    )
    return (
        Lookup.of(spellings.distinct(), ["province"])
        .join(tokenized, "left")
        .withColumn("starts_well", has_valid_prefix)
    )


def _build_product_lookup(name_counts: DataFrame) -> Lookup:
    spellings = name_counts.groupBy("product").agg(F.sum("count").alias("count"))
    by_form = spellings.groupBy(bare_form(F.col("product")).alias("product_form"))
    known_products = by_form.agg(
        most_frequent("product", "count").alias("known_product")
    )
    return Lookup.of(
        known_products.filter(F.col("product_form") != ""), ["product_form"]
    )


def _build_place_lookup(name_counts: DataFrame) -> Lookup:
    """Index each place by the prefixes of market + province + city, and by market + city.

    Only prefixes whose length is a power of two are indexed, which keeps the cost linear in the name length.
    """
    market, _, city = _get_known_forms()
    full_text = F.concat_ws("", "known_forms")
    exponents = F.sequence(F.lit(0), F.length(F.bin(F.length(full_text))) - 1)
    prefix_hashes = F.transform(
        exponents, lambda n: _hash_prefix(F.left(full_text, F.pow(2, n).cast("int")))
    )
    join_keys = F.array_distinct(
        F.array_append(prefix_hashes, _hash_prefix(F.concat_ws("", market, city)))
    )
    places = name_counts.groupBy(F.array(*_PLACE_FIELDS).alias("known_place")).agg(
        F.sum("count").alias("count")
    )
    normalized = places.withColumn("known_forms", F.transform("known_place", bare_form))
    return Lookup.of(
        normalized.withColumn("start_key", F.explode(join_keys)), ["start_key"]
    )


def _hash_prefix(text: Column) -> Column:
    """Hash the longest prefix of ``text`` whose length is a power of two."""
    return F.xxhash64(
        F.left(text, F.pow(2, F.length(F.bin(F.length(text))) - 1).cast("int"))
    )


def _get_known_forms() -> list[Column]:
    return [F.col("known_forms")[index] for index in range(len(_PLACE_FIELDS))]


def _split_into_records(lines: DataFrame) -> DataFrame:
    """Split each line into records of tokens (``words``), once per candidate segmentation (``cutting``).

    Lines are tokenized on whitespace alone, and also on nonstandard separators if present. Each subsequent record
    starts one token before a price. The first price may instead follow a very long product name, so both cases
    are tried.
    """

    def get_price_index(token: Column, index: Column) -> Column:
        return F.when(
            (index < F.size("words") - 2) & parse_price(token).isNotNull(), index
        )

    def explode_flag_values(condition: Column) -> Column:
        return F.explode(
            F.array_distinct(F.array(F.lit(False), F.coalesce(condition, F.lit(False))))
        )

    is_nonstandard = F.col("foreign")
    is_long_product = F.col("long_product")
    min_boundary = len(QUOTE_FIELDS) - 1
    tokens = F.when(
        is_nonstandard, F.split("line", rf"[{_NONSTANDARD_SEPARATORS}\s]+")
    ).otherwise(F.col("tokens"))
    boundaries = F.filter(
        "prices",
        lambda index, rank: (index >= min_boundary) & ~(is_long_product & (rank == 0)),
    )
    ends = F.array_append(boundaries, F.size("words") + 1)
    parts = F.zip_with(
        F.array_prepend(boundaries, 1),
        ends,
        lambda start, end: F.slice("words", start, end - start),
    )
    line_faults = _get_true_condition_names(
        separators=is_nonstandard,
        indent=get_token("product") == "",
        run_together=F.size("parts") > 1,
    )
    segmentation_id = (
        2 * is_nonstandard.cast("int") + is_long_product.cast("int")
    ).alias("cutting")
    return (
        with_tokens(lines)
        .withColumn(
            "foreign",
            explode_flag_values(F.col("line").rlike(f"[{_NONSTANDARD_SEPARATORS}]")),
        )
        .withColumn("words", F.array_remove(tokens, ""))
        .withColumn("prices", F.array_compact(F.transform("words", get_price_index)))
        .withColumn(
            "long_product", explode_flag_values(F.get("prices", 0) >= min_boundary)
        )
        .withColumn("parts", parts)
        .select(
            "line_key",
            segmentation_id,
            line_faults.alias("line_faults"),
            F.size("parts").alias("last_part"),
            "parts",
        )
        .select(
            "line_key",
            "cutting",
            "line_faults",
            "last_part",
            F.posexplode_outer("parts").alias("part", "words"),
        )
        .withColumns(
            {"part": F.col("part") + 1, "forms": F.transform("words", bare_form)}
        )
    )


def _find_product_candidates(
    records: DataFrame, products: Lookup, max_length: int
) -> DataFrame:
    """Return each ``product_width`` at which the leading tokens form a product, and the ``price`` if one follows."""
    width = F.col("product_width")
    first_length = F.length(F.get("forms", 0))
    # When two lines are concatenated, the first record's city becomes a prefix of the second record's product.
    suffix_lengths = F.when(
        F.col("part") > 1,
        F.sequence(F.lit(0), F.least(first_length, F.lit(max_length))),
    )
    form = F.concat_ws(
        "", F.right(F.get("forms", 0), "own_length"), F.slice("forms", 2, width - 1)
    )
    candidates = (
        records.filter(F.size("words") > 1)
        .withColumn(
            "product_width",
            F.explode(
                F.sequence(F.lit(1), F.least(F.size("words") - 1, F.lit(max_length)))
            ),
        )
        .withColumn("price", _parse_price_leniently(F.get("words", width)))
        .withColumn(
            "own_length", F.explode(F.coalesce(suffix_lengths, F.array(first_length)))
        )
    )
    # A single leading token followed by a price is accepted as a product even if no valid line contains it.
    is_single_token_product = (
        (F.col("part") == 1) & (width == 1) & F.col("price").isNotNull()
    )
    raw_product = F.when(is_single_token_product, F.get("words", 0)).alias(
        "own_product"
    )
    joined = products.join(
        candidates.select(
            *_RECORD_KEY, width, "price", raw_product, form.alias("product_form")
        ),
        "left",
    )
    product = F.coalesce("own_product", "known_product")
    parse = F.struct(
        F.length("product_form").alias("product_length"),
        product.alias("product"),
        "price",
    )
    longest_matches = (
        joined.filter(product.isNotNull())
        .groupBy(*_RECORD_KEY, width)
        .agg(F.max(parse).alias("reading"))
    )
    return longest_matches.select(*_RECORD_KEY, width, "reading.*")


def _find_place_candidates(
    records: DataFrame, places: Lookup, max_length: int
) -> DataFrame:
    """Return each span of ``place_width`` tokens at offset ``place_start`` that resolves to one known place.

    A span matches a place if its text is all or a prefix of market + province + city, or equals market + city.
    """
    market, province, city = _get_known_forms()
    start = F.col("place_start")
    text = F.col("place_text")
    remaining_forms = F.slice("forms", start + 1, max_length)
    remark_width = F.size("forms") - start - F.col("place_width")
    spans = (
        records.withColumn(
            "place_start", F.explode(F.sequence(F.lit(1), F.size("forms") - 1))
        )
        .withColumn(
            "place_width",
            F.explode(
                F.sequence(
                    F.lit(1), _count_words_in_prefix(remaining_forms, max_length)
                )
            ),
        )
        .withColumn(
            "place_text",
            F.concat_ws("", F.slice("forms", start + 1, F.col("place_width"))),
        )
        .select(
            *_RECORD_KEY, start, "place_width", remark_width.alias("remark_width"), text
        )
        .withColumn(
            "start_key",
            F.when(F.length(text).between(1, max_length), _hash_prefix(text)),
        )
    )
    spans = materialize(places.join(spans, "left_semi"))
    is_match = F.concat_ws("", "known_forms").startswith(text) | (
        F.concat_ws("", market, city) == text
    )
    place = F.struct(city.isNotNull(), "count", "known_place", "known_forms")
    unambiguous = (
        places.multiply(spans.select("start_key", text).distinct(), "place_text")
        .filter(is_match)
        .groupBy(text, market, normalize_province(province))
        .agg(F.sum("count").alias("count"), F.max(place).alias("place"))
        .groupBy(text)
        .agg(
            F.max_by("place", "count").alias("place"),
            (F.max("count") / F.sum("count")).alias("share"),
        )
        .filter(F.col("share") >= _MIN_PLACE_SHARE)
    )
    return split_join(
        spans,
        unambiguous.select(text, "place.known_place", "place.known_forms"),
        ["place_text"],
    )


def _count_words_in_prefix(words: Column, length: int) -> Column:
    """Count the ``words`` that start within the first ``length`` characters of their concatenation."""

    def accumulate(acc: Column, word: Column) -> Column:
        return F.array(acc[0] + (acc[1] < length).cast("int"), acc[1] + F.length(word))

    return F.aggregate(words, F.lit([0, 0]), accumulate)[0]


def _select_best_parses(
    product_candidates: DataFrame, place_candidates: DataFrame
) -> DataFrame:
    """Select the best parse of each record, keeping only the highest-scoring segmentation of each line.

    Segmentations are ranked by the length of matched text, then by the number of prices found.
    """
    middle_width = F.col("middle_width")
    # Accept a partial market name only if its position is consistent with a truncated line.
    has_full_market = F.length("place_text") >= F.length(_get_known_forms()[0])
    is_truncated = (middle_width <= _EXPECTED_MIDDLE_TOKENS) & (
        F.col("remark_width") == 0
    )
    parses = (
        product_candidates.join(place_candidates, _RECORD_KEY)
        .withColumn("middle_width", F.col("place_start") - F.col("product_width"))
        .filter((middle_width >= 0) & (has_full_market | is_truncated))
        .withColumn("price", F.when(middle_width > 0, F.col("price")))
        .withColumn("explained", F.col("product_length") + F.length("place_text"))
    )
    best = top_n_per_group(
        parses,
        _RECORD_KEY,
        [F.desc("explained"), "remark_width", "product_width", "middle_width"],
        1,
    )
    window = Window.partitionBy("line_key", "cutting")
    score = F.struct(
        F.sum("explained").over(window),
        F.count("price").over(window),
        -F.col("cutting"),
    )
    max_score = F.max("merit").over(Window.partitionBy("line_key"))
    return (
        best.withColumn("merit", score)
        .withColumn("top_merit", max_score)
        .filter("merit = top_merit")
    )


def _to_repaired_quotes(parses: DataFrame) -> DataFrame:
    """Return the quote fields and faults of each parse that has at least one fault."""
    middle_width = F.col("middle_width")
    price_width = (
        F.col("price").isNotNull() | (middle_width >= _EXPECTED_MIDDLE_TOKENS)
    ).cast("int")
    extra = F.slice(
        "words", F.col("product_width") + price_width + 1, middle_width - price_width
    )
    return (
        parses.withColumn("extra", F.nullif(F.array_join(extra, " "), F.lit("")))
        .withColumn(
            "place_forms",
            F.slice("forms", F.col("place_start") + 1, F.col("place_width")),
        )
        .withColumns(
            {
                field: _resolve_place_field(index)
                for index, field in enumerate(_PLACE_FIELDS)
            }
        )
        .select("line_key", "part", *QUOTE_FIELDS, _detect_faults().alias("faults"))
        .filter(F.size("faults") > 0)
    )


def _parse_price_leniently(token: Column) -> Column:
    """Parse a price, allowing full-width digits, a decimal comma, a doubled decimal point or a yuan suffix."""
    number = F.regexp_replace(normalize_name(token), r"元\z", "")
    return F.coalesce(
        parse_price(token),
        parse_price(F.regexp_replace(number, r"\.\.|,(?=\d{1,2}\z)", ".")),
    )


def _resolve_place_field(index: int) -> Column:
    """Return the line's own spelling of a place field if it is a single token, otherwise the reference value."""
    position = F.array_position("place_forms", F.col("known_forms")[index]).cast("int")
    raw_value = F.get("words", F.col("place_start") + position - 1)
    return F.when(position > 0, raw_value).otherwise(F.col("known_place")[index])


def _detect_faults() -> Column:
    """Return the names of the record's faults, based on the selected parse."""
    market, province, city = _get_known_forms()
    place = F.col("place_text")
    place_width = F.col("place_width")
    is_market_split = (place_width > 1) & (
        F.length(F.get("place_forms", 0)) < F.length(market)
    )
    is_place_complete = place.eqNullSafe(F.concat(market, province, city))
    is_city_in_next_record = (F.col("part") < F.col("last_part")) & (
        place == F.concat(market, province)
    )
    is_leading_field_split = (F.col("product_width") > 1) | (
        F.col("middle_width") > _EXPECTED_MIDDLE_TOKENS
    )
    record_faults = _get_true_condition_names(
        split_field=is_leading_field_split
        | is_market_split
        | (place_width > len(_PLACE_FIELDS)),
        missing_field=(F.col("middle_width") < _EXPECTED_MIDDLE_TOKENS)
        | ~(is_place_complete | is_city_in_next_record),
        joined_fields=is_place_complete & (place_width < len(_PLACE_FIELDS)),
        surplus_field=F.col("remark_width") > 0,
        price_format=F.col("price").isNotNull()
        & parse_price(F.get("words", F.col("product_width"))).isNull(),
    )
    return F.concat("line_faults", record_faults)


def _get_true_condition_names(**conditions: Column) -> Column:
    return F.array_remove(
        F.array(
            *(F.when(cond, name).otherwise("") for name, cond in conditions.items())
        ),
        "",
    )


def repair_broken_lines(
    spark: SparkSession, source: str, *, province_list: str | None = None
) -> DataFrame:
    """Recover quotes from malformed lines and report the faults found in each."""
    province_lines = read_province_lines(
        spark, province_source(spark, source, province_list)
    )
    return repair_lines(read_quote_lines(spark, source, numbered=True), province_lines)
