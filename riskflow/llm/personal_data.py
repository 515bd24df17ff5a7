"""Information-theoretic sanitisation (Sánchez and Batet, 2016), using only built-in Spark expressions.

Masking an identifier is not enough when it can be inferred from the surrounding words. Each distinct identifier is a
protected *entity* with information content ``-log p(entity)``. A term's *disclosure* of an entity is their
pointwise mutual information as a fraction of that content: 0 if the term is independent of the entity, and
1 if the term occurs only in documents that contain the entity. All probabilities are estimated over the whole corpus.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
)

from riskflow.llm.documents import (
    KEY_COLUMNS,
    select_keyed_texts,
    let,
    text,
    with_struct_fields,
    join_findings,
)
from riskflow.llm.identifiers import (
    extract_digits,
    identifiers,
    matches,
    may_contain_identifiers,
    prefix_scan,
)
from riskflow.llm.workspace import Workspace, keep

TERM_PATTERN = r"\p{L}{3,}"
REDACTION_PLACEHOLDER = "[REDACTED]"

_STEM_LENGTH = 2
# Map lookups and string indexing are linear scans in Spark. A directory or a log can have thousands
# of spans, so each document's terms are hash-bucketed and its text is split into fixed-length pages.
_TERM_BUCKETS = 128
_PAGE_LENGTH = 512


def sanitize(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    min_texts: int = 1,
    context_terms: int = 10,
) -> DataFrame:
    """Mask all identifiers and the terms that would reveal them.

    A term is revealing in a document if its disclosure of one of the document's entities is at least
    ``max_disclosure``, counting every document that contains both. It must also occur within ``context_terms`` terms
    of the entity in at least ``min_texts`` distinct texts, or at any distance in at least ``max(min_texts, 2)``.
    ``min_texts`` defaults to 1 because a surname may occur only once, next to its owner's address. A revealing term
    is generalised to its prefix (``Jo*``) throughout that document, or redacted if even the prefix could reach the
    threshold. Documents without identifiers are never changed.

    Adds ``spans`` (``kind``, ``start``, ``end`` in code points, ``replacement``; identifiers ordered by kind and start,
    then spans of kind ``term``) and ``sanitized_text``, in which overlapping spans are replaced as one. Null
    text has no spans and stays null. Duplicate rows count towards probabilities, but not towards ``min_texts``.
    """
    findings = _find_revealing_terms(
        select_keyed_texts(docs), max_disclosure, min_texts, context_terms
    )

    def build_result(spans: Column) -> Column:
        sanitized_text = when(size(spans) > 0, _replace(text(), spans)).otherwise(
            text()
        )
        return struct(spans.alias("spans"), sanitized_text.alias("sanitized_text"))

    # Join only the texts that may change. The findings grow with the corpus, so never broadcast them.
    is_candidate = may_contain_identifiers(text())
    masked = join_findings(
        docs.filter(is_candidate),
        findings.hint("merge"),
        lambda finding: let(
            _build_redaction_spans(text(), finding["replacements"]), build_result
        ),
    )
    unchanged = struct(array().alias("spans"), col("text").alias("sanitized_text"))
    return masked.union(with_struct_fields(docs.filter(~is_candidate), unchanged))


def _find_revealing_terms(
    texts: DataFrame, max_disclosure: float, min_texts: int, context_terms: int
) -> DataFrame:
    """For each document with revealing terms, return a bucketed map from term to whether it can be generalised."""
    n_docs = texts.count()

    def compute_disclosure(joint_count_col: str, marginal_count_col: str) -> Column:
        return 1 - try_divide(
            log(col(joint_count_col) / col(marginal_count_col)),
            log(col("with_entity") / n_docs),
        )

    with Workspace() as workspace:
        mentions = workspace.store(_locate_mentions(texts), "mentions")
        contexts = workspace.store(
            _extract_entity_contexts(mentions, context_terms), "contexts"
        )
        entity_aggs = F.count("*").alias("with_entity"), (
            F.min("fingerprint") < F.max("fingerprint")
        ).alias("recurs")
        entity_counts = workspace.store(
            contexts.groupBy("entity").agg(*entity_aggs), "entities"
        )
        # Skip entities found in only one text: their distant terms cannot reach the minimum support of two.
        recurring_contexts = workspace.store(
            contexts.join(entity_counts.filter("recurs"), "entity", "left_semi"),
            "recurring",
        )
        distant_terms = workspace.store(
            _find_out_of_context_terms(mentions, recurring_contexts), "distant-terms"
        )
        near_terms = contexts.select(
            *KEY_COLUMNS, "entity", "terms", lit(True).alias("near")
        )
        all_terms = near_terms.unionByName(distant_terms.withColumn("near", lit(False)))
        entity_terms = all_terms.select(
            *KEY_COLUMNS, "entity", "near", explode("terms").alias("term")
        )

        per_text = entity_terms.groupBy("entity", "term", "fingerprint", "near").count()
        has_min_support = (count_if("near") >= max(min_texts, 1)) | (
            F.count("*") >= max(min_texts, 2)
        )
        cooccurrences = per_text.groupBy("entity", "term").agg(
            F.sum("count").alias("together"), has_min_support.alias("supported")
        )
        cooccurrences = workspace.store(
            cooccurrences.filter("supported").drop("supported"), "co-occurrences"
        )

        doc_terms = texts.select(
            explode(array_distinct(_terms(col("text")))).alias("term")
        )
        term_counts = workspace.store(
            doc_terms.groupBy("term").agg(F.count("*").alias("with_term")), "terms"
        )
        # A stem is at least as frequent as its most frequent term, which gives an upper bound on its disclosure.
        stem = substring("term", 1, _STEM_LENGTH).alias("stem")
        stem_counts = workspace.store(
            term_counts.groupBy(stem).agg(F.max("with_term").alias("with_stem")),
            "stems",
        )

        pair_stats = (
            cooccurrences.join(term_counts, "term")
            .join(entity_counts, "entity")
            .select("*", stem)
        )
        revealing_pairs = pair_stats.filter(
            compute_disclosure("together", "with_term") >= max_disclosure
        ).join(stem_counts, "stem")
        can_generalise = compute_disclosure("with_entity", "with_stem") < max_disclosure
        masking_rules = workspace.store(
            revealing_pairs.select(
                "entity", "term", can_generalise.alias("generalised")
            ),
            "revealing",
        )

        terms_to_mask = entity_terms.join(masking_rules, ["entity", "term"])
        per_term = terms_to_mask.groupBy(*KEY_COLUMNS, "term").agg(
            F.min("generalised").alias("safe")
        )
        per_bucket = per_term.groupBy(
            *KEY_COLUMNS, _term_bucket(col("term")).alias("bucket")
        )
        buckets = per_bucket.agg(_collect_map("term", "safe").alias("terms"))
        return keep(
            buckets.groupBy(*KEY_COLUMNS).agg(
                _collect_map("bucket", "terms").alias("replacements")
            ),
            "revealing-terms",
        )


def _term_bucket(term: Column) -> Column:
    return pmod(F.hash(term), lit(_TERM_BUCKETS))


def _collect_map(key: str, value: str) -> Column:
    return map_from_entries(collect_list(struct(key, value)))


def _terms(text_col: Column) -> Column:
    return transform(
        regexp_extract_all(text_col, lit(TERM_PATTERN), 0), lambda term: lower(term)
    )


def _locate_mentions(texts: DataFrame) -> DataFrame:
    """Return a ``row`` id, the ordered ``terms`` and the ``mentions`` of each row that contains an identifier.

    Each mention has an ``entity``, the number of terms that start ``before`` it, and the index of the first
    term that ends ``after`` it.
    """

    def locate(terms: Column) -> Column:
        def build_mention(match: Column) -> Column:
            kind, value = match["kind"], match["value"]
            value = when(kind.isin("card", "phone"), extract_digits(value)).otherwise(
                lower(value)
            )
            before = _bisect_array(terms, lambda term: term["start"] < match["start"])
            after = _bisect_array(terms, lambda term: term["end"] <= match["end"])
            return struct(
                concat_ws(":", kind, value).alias("entity"),
                before.alias("before"),
                after.alias("after"),
            )

        lowercase_terms = transform(terms, lambda term: lower(term["value"]))
        return struct(
            lowercase_terms.alias("terms"),
            transform("found", build_mention).alias("mentions"),
        )

    text_col = col("text")
    identifier_matches = explode(
        F.filter(
            array(identifiers(text_col)), lambda valid_matches: size(valid_matches) > 0
        )
    )
    matched_texts = texts.filter(may_contain_identifiers(text_col)).select(
        "*", identifier_matches.alias("found")
    )
    mentions = matched_texts.select(
        *KEY_COLUMNS, inline(transform(array(matches(text_col, TERM_PATTERN)), locate))
    )
    return mentions.withColumn("row", monotonically_increasing_id())


def _bisect_array(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the items that satisfy ``predicate`` by binary search. Matching items must precede all others."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + F.pow(2, exponent).cast("int")
        return when(predicate(get(items, next_count - 1)), next_count).otherwise(count)

    exponents = sequence(
        log2(greatest(size(items), lit(1))).cast("int"), lit(0), lit(-1)
    )
    return aggregate(exponents, lit(0), advance)


def _extract_entity_contexts(mentions: DataFrame, context_terms: int) -> DataFrame:
    """Return one row per document and ``entity``, with the distinct ``terms`` near the entity's mentions.

    ``inside`` lists the positions of the terms that are part of those mentions.
    """

    def add_context_terms(mention: Column) -> Column:
        before = mention["before"]
        after = mention["after"]
        left = _position_range(greatest(before - context_terms, lit(0)), before)
        right = _position_range(after, least(after + context_terms, size("terms")))
        return mention.withField(
            "terms",
            transform(concat(left, right), lambda position: get("terms", position)),
        )

    mention_contexts = mentions.select(
        *KEY_COLUMNS, "row", inline(transform("mentions", add_context_terms))
    )
    terms = array_distinct(flatten(collect_list("terms")))
    mention_positions = flatten(
        collect_list(_position_range(col("before"), col("after")))
    )
    return mention_contexts.groupBy(*KEY_COLUMNS, "row", "entity").agg(
        terms.alias("terms"), mention_positions.alias("inside")
    )


def _find_out_of_context_terms(mentions: DataFrame, contexts: DataFrame) -> DataFrame:
    """For each context, return the document's distinct ``terms`` outside both the context and the entity's mentions."""
    doc_terms = mentions.select("row", col("terms").alias("all_terms"))
    positions = array_except(_position_range(lit(0), size("all_terms")), "inside")
    distant_terms = array_except(
        transform(positions, lambda position: get("all_terms", position)), "terms"
    )
    return contexts.join(doc_terms.hint("merge"), "row").select(
        *KEY_COLUMNS, "entity", distant_terms.alias("terms")
    )


def _position_range(start: Column, end: Column) -> Column:
    """Return the integers from ``start`` (inclusive) to ``end`` (exclusive)."""
    return when(start < end, sequence(start, end - 1)).otherwise(array())


def _build_redaction_spans(text_col: Column, replacements: Column) -> Column:
    def build_span(kind: Column, match: Column, replacement: Column) -> Column:
        offsets = match["start"].alias("start"), match["end"].alias("end")
        return struct(kind.alias("kind"), *offsets, replacement.alias("replacement"))

    def build_identifier_span(match: Column) -> Column:
        return build_span(
            match["kind"], match, concat(lit("["), upper(match["kind"]), lit("]"))
        )

    def can_generalise(match: Column) -> Column:
        term = lower(match["value"])
        return try_element_at(try_element_at(replacements, _term_bucket(term)), term)

    def build_term_span(match: Column) -> Column:
        stem = concat(substring(match["value"], 1, _STEM_LENGTH), lit("*"))
        return build_span(
            lit("term"),
            match,
            when(can_generalise(match), stem).otherwise(REDACTION_PLACEHOLDER),
        )

    terms = let(
        when(replacements.isNotNull(), text_col).otherwise(""),
        lambda search_text: matches(search_text, TERM_PATTERN),
    )
    revealing_terms = F.filter(terms, lambda match: can_generalise(match).isNotNull())
    return concat(
        transform(identifiers(text_col), build_identifier_span),
        transform(revealing_terms, build_term_span),
    )


def _replace(text_col: Column, spans: Column) -> Column:
    """Apply each span's replacement to the text. A span that starts inside another is merged into it."""

    def to_sort_key(span: Column) -> Column:
        sort_fields = span["start"].alias("start"), (-span["end"]).alias("minus_end")
        return struct(*sort_fields, span["replacement"].alias("by"))

    def rebuild_text(
        sorted_spans: Column, running_max_ends: Column, pages: Column
    ) -> Column:
        def build_fragment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(running_max_ends, index - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(_paged_substring(pages, prev_end, span["start"]), span["by"]),
            )

        return concat(
            array_join(transform(sorted_spans, build_fragment), ""),
            substr(text_col, array_max(running_max_ends) + 1),
        )

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        ends = transform(sorted_spans, lambda span: -span["minus_end"])
        pages = regexp_extract_all(text_col, lit(f"(?s).{{1,{_PAGE_LENGTH}}}"), 0)
        bindings = struct(
            prefix_scan(ends, greatest).alias("reached"), pages.alias("pages")
        )
        return let(
            bindings,
            lambda bound: rebuild_text(sorted_spans, bound["reached"], bound["pages"]),
        )

    return let(sort_array(transform(spans, to_sort_key)), replace_sorted_spans)


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return the substring from code point ``start`` to ``end``, reading only the pages it spans."""
    page_indices = sequence(
        *((offset / _PAGE_LENGTH).cast("int") for offset in (start, end))
    )
    page_text = array_join(transform(page_indices, lambda index: get(pages, index)), "")
    return substring(page_text, start % _PAGE_LENGTH + 1, end - start)
