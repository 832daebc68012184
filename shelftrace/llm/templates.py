"""Extract the main text of web pages by inferring each host's template from token equivalence classes.

Tokens with the same occurrence count on every page of a host, such as the tags and boilerplate of its page frame, come
from the same part of its template. A class of such tokens is valid if they always appear in the same order and its
occurrences nest within the other classes. The valid classes make up the template, and the text between their tokens
fills its slots (Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", 2003). The article is the
innermost part of the template whose slots contain most of the host's non-boilerplate text.

A host may have many layouts, so classes are computed both host-wide and per layout, where a layout is the set of pages
with the same frame elements and declared language. A layout gets a template regardless of its share of the host.

Occurrence vectors are reduced to signatures by grouped aggregation, so all pages of a host contribute without
being collected into a single task.
"""

import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.numbers import null_to_zero
from shelftrace.llm import corpus
from shelftrace.llm.batches import map_columns
from shelftrace.llm.corpus import join_by_lookup_size, null_to_empty
from shelftrace.llm.markup import HEADING_TAGS, ROOT_ROLE, Page, TextBlock
from shelftrace.llm.urls import url_host
from shelftrace.operators.joins import lookup_join
from shelftrace.runtime import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

# Minimum fraction of a class's pages on which it must have the same token order and be properly nested.
MIN_VALID_SHARE = 0.9
# Text must appear on at least this many pages to count as boilerplate, since articles can match by chance.
MIN_TEMPLATE_TEXT_PAGES = 5
# Text whose class has no frame element must also appear on this fraction of its layout's or host's pages, since
# versions of the same article share lists and figures.
MIN_TEMPLATE_TEXT_SHARE = 0.2

# Tokens on at least this fraction of a host's pages are broadcast to all of them. The rest are joined per page.
_COMMON_TOKEN_SHARE = 0.05
# Sentinel for all layouts of a host. Real layout hashes are never negative.
_HOST_WIDE_LAYOUT = -1
_GROUP_KEY = ("host", "layout")
_HTML_LANG_PATTERN = re.compile(
    r"""<html\b[^<>]*?\blang\s*=\s*["']?([\w-]+)""", re.IGNORECASE
)

# Prose elements, plus other elements that can be part of an article but never the whole article.
_PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
_PART_TAGS = _PROSE_TAGS | {"dl", "figure", "ol", "ul"}
# Semantic elements that mark the main content, and the weight multiplier for their text.
_LANDMARK_TAGS = ("article", "main")
_LANDMARK_WEIGHT = 10


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and article `text` for each row of `pages`, one whitespace-normalised block per line.

    A page with no host, or the only page on its host, has no template and is scored on its own slots. Null, empty or
    text-free HTML yields empty text, and malformed markup is parsed on a best-effort basis. Duplicate rows each get a
    result, and duplicates of an article never turn its text into boilerplate. Empty input yields empty output.
    """
    outlines = _build_page_outlines(pages)
    keyed_pages = _select_with_host_and_digest(pages, "page_id", "url")
    templated = _with_token_entries(
        keyed_pages,
        outlines,
        materialize(_build_templates(outlines)),
        "n_pages",
        "slot_chars",
    )
    return map_columns(
        templated.drop("host", "digest"),
        ["html", "entries"],
        "text string",
        _extract_article_text,
    )


def infer_templates(pages: DataFrame) -> DataFrame:
    """Return each template `token` per `host`, with its `class`, `n_pages` and the `slot_chars` it directly contains.

    `layout` identifies the group of pages in which the token was found, and is -1 for the whole host.
    """
    return _build_templates(_build_page_outlines(pages)).drop("is_common")


def _select_with_host_and_digest(pages: DataFrame, *columns: str) -> DataFrame:
    """Select `columns`, `html`, the hashed `host`, and a `digest` shared by identical pages on the same host."""
    host = url_host(F.col("url").cast("string"))
    host_hash = F.when(host.isNotNull(), F.xxhash64(host)).alias("host")
    df = pages.select(*columns, host_hash, null_to_empty("html").alias("html"))
    return df.withColumn("digest", F.xxhash64("host", "html"))


def _build_page_outlines(pages: DataFrame) -> DataFrame:
    tokens_type = "array<struct<token: long, n: int, role: long, n_chars: int, is_frame: boolean>>"
    schema = f"content long, layout long, tokens {tokens_type}, sequence array<int>"
    outlines = map_columns(
        _select_with_host_and_digest(pages).filter(F.col("host").isNotNull()),
        ["html"],
        schema,
        _parse_outline,
    )
    return materialize(outlines.withColumn("page", F.monotonically_increasing_id()))


def _explode_layout_groups(outlines: DataFrame) -> DataFrame:
    """Emit two rows per page: one with its own `layout` and one with the host-wide sentinel."""
    return outlines.withColumn(
        "layout", F.explode(F.array("layout", F.lit(_HOST_WIDE_LAYOUT)))
    )


def _build_templates(outlines: DataFrame) -> DataFrame:
    classes = materialize(_find_equivalence_classes(outlines))
    sequences = outlines.select(
        *_GROUP_KEY, "digest", "sequence", F.col("tokens.token").alias("tokens")
    )
    orders = map_columns(
        _with_token_entries(sequences, outlines, classes, "class"),
        ["sequence", "tokens", "layout", "entries"],
        "orders array<struct<layout: long, class: long, order: long>>",
        _compute_class_orders,
    )
    agreement_counts = (
        orders.select("host", F.inline("orders"))
        .groupBy(*_GROUP_KEY, "class", "order")
        .count()
        .groupBy(*_GROUP_KEY, "class")
        .agg(F.max("count").alias("n_agreeing"))
    )
    is_valid = F.col("n_agreeing") >= MIN_VALID_SHARE * F.col("n_pages")
    valid_classes = classes.join(agreement_counts, [*_GROUP_KEY, "class"]).filter(
        is_valid
    )
    return valid_classes.select(
        *_GROUP_KEY, "class", "token", "n_pages", "slot_chars", "is_common"
    )


def _with_token_entries(
    df: DataFrame, outlines: DataFrame, tokens: DataFrame, *columns: str
) -> DataFrame:
    """Add an `entries` column covering all `tokens` on each page, as arrays of layout, token and the given `columns`.

    A host has few common tokens, so they are broadcast as one list per host if all lists fit the broadcast limit. The
    rest are joined by token, so list size does not grow with the size of the host.
    """
    entry = F.array("layout", "token", *columns)
    entry_lists = (
        tokens.filter("is_common")
        .groupBy("host")
        .agg(F.collect_list(entry).alias("common"))
    )
    entry_lists, metrics = materialize_with_metrics(
        entry_lists, n_entries=null_to_zero(F.sum(F.size("common")))
    )
    if 64 * metrics["n_entries"] <= corpus.BROADCAST_BYTES:
        df = df.join(F.broadcast(entry_lists), "host", "left")
        tokens = tokens.filter(~F.col("is_common"))
    else:
        df = df.withColumn("common", F.lit(None))

    join_key = [*_GROUP_KEY, "token"]
    tokens, n_tokens = materialize_with_count(tokens.select(*join_key, *columns))
    occurrences = _explode_layout_groups(outlines).select(
        *_GROUP_KEY, "digest", F.explode("tokens.token").alias("token")
    )
    entry_lists = (
        join_by_lookup_size(occurrences, tokens, join_key, 64 * n_tokens)
        .groupBy("digest")
        .agg(F.collect_set(entry).alias("own"))
    )
    entry_lists, metrics = materialize_with_metrics(
        entry_lists, n_entries=null_to_zero(F.sum(F.size("own")))
    )
    df = join_by_lookup_size(
        df, entry_lists, ["digest"], 64 * metrics["n_entries"], "left"
    )
    return df.withColumn(
        "entries", F.flatten(F.array_compact(F.array("common", "own")))
    ).drop("common", "own")


def _find_equivalence_classes(outlines: DataFrame) -> DataFrame:
    """Find repeated tokens per host and layout whose occurrence vector, hashed as `class`, matches an element's."""
    group_sizes = (
        _explode_layout_groups(outlines)
        .groupBy(*_GROUP_KEY)
        .agg(F.count("*").alias("group_pages"))
    )
    host_sizes = outlines.groupBy("host").agg(F.count("*").alias("host_pages"))
    # Fall back to host-wide classes if a layout is the host's only one or has too few pages to detect boilerplate.
    needs_own_template = F.col("group_pages").between(
        MIN_TEMPLATE_TEXT_PAGES, F.col("host_pages") - 1
    )
    groups = lookup_join(group_sizes, host_sizes, ["host"]).filter(
        (F.col("layout") == _HOST_WIDE_LAYOUT) | needs_own_template
    )
    groups, n_groups = materialize_with_count(groups)
    token_stats = (
        _explode_layout_groups(outlines)
        .select(*_GROUP_KEY, "page", "content", F.inline("tokens"))
        .groupBy(*_GROUP_KEY, "token", "role")
        .agg(
            F.bit_xor(F.xxhash64("page", "n")).alias("class"),
            F.count("*").alias("n_pages"),
            (F.min("content") != F.max("content")).alias("pages_differ"),
            F.max("n_chars").alias("n_chars"),
            F.max("is_frame").alias("is_frame"),
        )
    )

    n_pages = F.col("n_pages")
    class_window = Window.partitionBy(*_GROUP_KEY, "class")
    is_element = F.col("token") == F.col("role")
    is_frequent = F.when(is_element, n_pages > 1).otherwise(
        F.col("pages_differ") & (n_pages >= MIN_TEMPLATE_TEXT_PAGES)
    )
    marks_boilerplate = F.col("is_frame") | is_element & (
        n_pages >= MIN_TEMPLATE_TEXT_SHARE * F.col("group_pages")
    )
    passthrough_columns = ("class", "n_pages", "is_frame", "group_pages", "host_pages")
    # All other text is slot content. It counts once towards its element, regardless of how many pages contain it.
    return (
        join_by_lookup_size(token_stats, groups, _GROUP_KEY, 48 * n_groups)
        .groupBy(
            *_GROUP_KEY,
            F.when(is_frequent, F.col("token")).otherwise(F.col("role")).alias("entry"),
            "role",
        )
        .agg(
            *(
                F.max(F.when(is_frequent, F.col(name))).alias(name)
                for name in passthrough_columns
            ),
            null_to_zero(F.sum(F.when(~is_frequent, F.col("n_chars")))).alias(
                "slot_chars"
            ),
        )
        .withColumnRenamed("entry", "token")
        .filter(F.col("class").isNotNull())
        .withColumn("is_fixed", F.max(marks_boilerplate).over(class_window))
        .filter(is_element | F.col("is_fixed"))
        .withColumn("is_common", n_pages >= _COMMON_TOKEN_SHARE * F.col("host_pages"))
    )


def _parse_outline(
    html: str,
) -> tuple[int, int, list[tuple[int, int, int, int, bool]], list[int]]:
    """Return content and layout hashes, the distinct tokens, and their sequence as indexes (`~index` for end tags)."""
    page = Page(html)
    frame_paths = _hash_frame_paths(page)
    content_blocks = [
        block for block in page.blocks if block.role not in page.furniture
    ]
    text_tokens = {
        block.token: (block.role, block.plain_chars) for block in content_blocks
    }
    counts = Counter(
        token for token in page.tokens if token in page.roles or token in text_tokens
    )
    index = {token: position for position, token in enumerate(counts)}
    index |= {~token: ~position for token, position in index.items()}
    return (
        _hash_tokens(text_tokens),
        _hash_layout(html, frame_paths),
        [
            (token, n, *text_tokens.get(token, (token, 0)), token in frame_paths)
            for token, n in counts.items()
        ],
        [index[token] for token in page.tokens if token in index],
    )


def _hash_frame_paths(page: Page) -> dict[int, int]:
    """Hash the label path of each role outside prose, articles and `page.furniture`. Repeated siblings share a hash."""
    paths = {ROOT_ROLE: ROOT_ROLE}
    for token, role in page.roles.items():
        is_excluded = (
            role.parent in page.furniture or page.roles[role.parent].tag == "article"
        )
        if (
            token != ROOT_ROLE
            and role.parent in paths
            and role.tag not in _PART_TAGS
            and not is_excluded
        ):
            paths[token] = (
                xxhash.xxh3_64_intdigest(role.label.encode(), paths[role.parent]) >> 1
            )
    return paths


def _hash_layout(html: str, frame_paths: dict[int, int]) -> int:
    lang_match = _HTML_LANG_PATTERN.search(html)
    language = lang_match[1].lower() if lang_match else ""
    return _hash_tokens([*sorted(set(frame_paths.values())), *language.encode()])


def _compute_class_orders(
    sequence: list[int], tokens: list[int], layout: int, entries: list[list[int]]
) -> tuple[list]:
    """Run `_find_nested_classes` on a page for both the host-wide classes and those of its layout."""
    orders = []
    for group in (_HOST_WIDE_LAYOUT, layout):
        class_by_token = {
            token: class_id
            for entry_layout, token, class_id in entries
            if entry_layout == group
        }
        orders += [
            (group, *class_order)
            for class_order in _find_nested_classes(sequence, tokens, class_by_token)
        ]
    return (orders,)


def _find_nested_classes(
    sequence: list[int], tokens: list[int], class_by_token: dict[int, int]
) -> list[tuple[int, int]]:
    """Return (class, order hash) for each class that has a consistent token order and nests properly on this page."""
    class_by_token = class_by_token | {
        ~token: class_id for token, class_id in class_by_token.items()
    }
    page_tokens = [
        token
        for token in (
            tokens[index] if index >= 0 else ~tokens[~index] for index in sequence
        )
        if token in class_by_token
    ]
    tokens_by_class = defaultdict(list)
    for token in page_tokens:
        tokens_by_class[class_by_token[token]].append(token)
    orders = {
        class_id: list(dict.fromkeys(class_tokens))
        for class_id, class_tokens in tokens_by_class.items()
    }
    orders = {
        class_id: order
        for class_id, order in orders.items()
        if tokens_by_class[class_id]
        == order * (len(tokens_by_class[class_id]) // len(order))
    }

    # Boilerplate text can appear in any element, so only tags are checked for nesting.
    tags = set(page_tokens) & {~token for token in page_tokens}
    tags_by_class = {
        class_id: [token for token in order if token in tags]
        for class_id, order in orders.items()
    }
    open_classes = []
    for token in filter(tags.__contains__, page_tokens):
        if (class_id := class_by_token[token]) not in orders:
            continue
        if token == tags_by_class[class_id][0]:
            open_classes.append(class_id)
        while open_classes[-1] != class_id:
            del orders[open_classes.pop()]
        if token == tags_by_class[class_id][-1]:
            open_classes.pop()
    return [(class_id, _hash_tokens(order)) for class_id, order in orders.items()]


def _extract_article_text(html: str, entries: list[list[int]]) -> tuple[str]:
    page = Page(html)
    groups = (_HOST_WIDE_LAYOUT, _hash_layout(html, _hash_frame_paths(page)))
    # Host-wide entries sort first, so layout-specific entries override them.
    template = {
        token: (n_pages, n_chars)
        for entry_layout, token, n_pages, n_chars in sorted(entries)
        if entry_layout in groups
    }
    slots = [
        block
        for block in page.blocks
        if block.token not in template
        and block.role not in page.furniture
        and (block.plain_chars or page.roles[block.role].tag in _PROSE_TAGS)
    ]
    article_roles = {_find_article_role(page, slots, template)}
    for token, role in page.roles.items():
        if role.parent in article_roles:
            article_roles.add(token)

    # The headline may come just before the element that contains the article.
    headline, body = [], []
    for block in slots:
        is_headline = page.roles[block.role].tag == "h1"
        if block.role in article_roles:
            body.append(block.text)
            headline = [] if is_headline else headline
        elif is_headline and not body:
            headline = [block.text]
    return ("\n".join(headline + body),)


def _find_article_role(
    page: Page, slots: list[TextBlock], template: dict[int, tuple[int, int]]
) -> int:
    """Find the article's role by descending from the root while one child has most of the host's typical slot text."""
    direct_chars = Counter()
    children = defaultdict(list)
    for block in slots:
        direct_chars[block.role] += block.plain_chars
    content_roles = {
        token: role
        for token, role in page.roles.items()
        if token != ROOT_ROLE and token not in page.furniture
    }
    for token, role in content_roles.items():
        children[role.parent].append(token)
    repeat_counts = _count_repeated_siblings(page, children)

    weights = Counter()
    for token, role in reversed(content_roles.items()):
        n_pages, slot_chars = template.get(token, (0, 0))
        weights[token] += (slot_chars + direct_chars[token]) / (n_pages + 1)
        weights[token] *= _LANDMARK_WEIGHT if role.tag in _LANDMARK_TAGS else 1
        # Average over repeated records, such as comments or teasers, so that they count as a single record.
        is_record = len(children[token]) > 1 and role.tag != "section"
        weights[role.parent] += weights[token] / (
            repeat_counts[token] if is_record else 1
        )

    current = ROOT_ROLE
    while children[current] and page.roles[current].tag != "article":
        best = max(children[current], key=weights.__getitem__)
        total = (
            sum(weights[child] for child in children[current]) + direct_chars[current]
        )
        has_paragraphs = any(
            content_roles[child].tag == "p" and direct_chars[child]
            for child in children[current]
        )
        is_frame = (
            best in template
            or content_roles[best].tag in _LANDMARK_TAGS
            or not has_paragraphs
        )
        if (
            2 * weights[best] <= total
            or repeat_counts[best] > 1
            or content_roles[best].tag in _PART_TAGS
            or not is_frame
        ):
            break
        current = best
    return current


def _count_repeated_siblings(
    page: Page, children: dict[int, list[int]]
) -> dict[int, float]:
    """Count, for each role, the elements per parent whose subtrees have the same label structure."""
    shape_by_role = {}
    shape_ids = {}
    counts = Counter()
    for token, role in reversed(page.roles.items()):
        shape = role.label, frozenset(shape_by_role[child] for child in children[token])
        shape_by_role[token] = shape_ids.setdefault(shape, len(shape_ids))
        counts[role.parent, shape_by_role[token]] += (
            role.count / page.roles[role.parent].count
        )
    return {
        token: max(counts[role.parent, shape_by_role[token]], 1)
        for token, role in page.roles.items()
    }


def _hash_tokens(tokens: Iterable[int]) -> int:
    return xxhash.xxh3_64_intdigest(array("q", tokens)) >> 1
