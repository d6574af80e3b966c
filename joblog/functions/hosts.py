"""Expansion of compressed host lists such as ``arc[0003-0005,0010]``.

Both expansions are written with Spark's higher-order functions, so they stay
in the JVM; a malformed list gives null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters followed by a bracketed list of numbers, commas and hyphens, matched
# at the start of the text only; whatever follows the first ']' is ignored.
BRACKET_LIST = r"^([A-Za-z]+)\[([0-9,\-]+)\]"
# One list item: a number or an inclusive range of numbers.
ITEM = r"^[0-9]{1,18}(-[0-9]{1,18})?$"
# Hosts in one list beyond which it is taken for damaged.
MOST_HOSTS = 1_000_000
# A comma that is not inside brackets separates two host groups.
GROUP_SEPARATOR = r",(?![^\[]*\])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sound(items: Column) -> Column:
    """Whether all items are numbers or ranges, of a believable number of hosts together."""

    def count(item: Column) -> Column:
        lo, hi = (F.substring_index(item, "-", side).try_cast("double") for side in (1, -1))
        return F.coalesce(F.greatest(hi - lo + 1, F.lit(0.0)), F.lit(0.0))

    hosts = F.aggregate(items, F.lit(0.0), lambda total, item: total + count(item))
    return F.forall(items, lambda item: item.rlike(ITEM)) & (hosts <= MOST_HOSTS)


def _expand_items(prefix: Column, items: Column, pad: int | None) -> Column:
    """Expand number and range items into host names.

    ``pad`` zero-pads numbers to at least that many digits; ``None`` keeps the
    width of each item's own first number.
    """

    def one(item: Column) -> Column:
        first = F.substring_index(item, "-", 1)
        last = F.substring_index(item, "-", -1)
        lo = first.cast("long")
        hi = last.cast("long")
        width = F.lit(pad) if pad is not None else F.length(first)

        def name(n: Column) -> Column:
            digits = n.cast("string")
            padded = F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0"))
            return F.concat(prefix, padded)

        return F.when(lo <= hi, F.transform(F.sequence(lo, hi), name)).otherwise(
            F.array().cast("array<string>")
        )

    return F.flatten(F.transform(items, one))


def expand_hosts(nodes, pad: int | None = 4, all_groups: bool = False) -> Column:
    """Expand a host list the way the feature job always has.

    ``letters[items]`` at the start expands each item (a number or an
    inclusive range) to the letters plus the number, zero-padded to ``pad``
    digits; descending ranges give nothing and repeats stay.  Any other text
    is a single host as written.  Null input, a malformed item or more than a
    million hosts give null.

    ``pad=None`` keeps each number's own width; ``all_groups=True`` expands
    every comma-separated group instead of the first (see
    :func:`expand_hosts_exact`).
    """
    if all_groups:
        return expand_hosts_exact(nodes, pad)
    text = _col(nodes)
    prefix = F.regexp_extract(text, BRACKET_LIST, 1)
    items = F.split(F.regexp_extract(text, BRACKET_LIST, 2), ",")
    valid = _sound(items)
    # Bound to a variable, the list is matched once and not again for each host.
    group = F.array(F.struct(prefix.alias("prefix"), items.alias("items")))
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(
            text.rlike(BRACKET_LIST),
            F.when(valid, F.flatten(F.transform(group, lambda g: _expand_items(g["prefix"], g["items"], pad)))),
        )
        .otherwise(F.array(text))
    )


def host_list_problem(nodes) -> Column:
    """Why :func:`expand_hosts` gives no host: ``null``, ``malformed`` or ``empty``.

    Null when the list expands to at least one host.
    """
    text = _col(nodes)
    items = F.split(F.regexp_extract(text, BRACKET_LIST, 2), ",")
    valid = _sound(items)
    hosts = expand_hosts(text)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text.rlike(BRACKET_LIST) & ~valid, F.lit("malformed"))
        .when(F.size(hosts) == 0, F.lit("empty"))
    )


def expand_hosts_exact(nodes, pad: int | None = None) -> Column:
    """Expand every comma-separated group, keeping each number's own width.

    ``gfx[501-502]`` gives ``gfx501 gfx502`` and ``arc[0009-0011],xpc0002``
    gives four hosts.  Null, ``None assigned`` or any malformed item gives
    null for the whole list.  ``pad`` zero-pads every number to at least
    that many digits instead.
    """
    text = _col(nodes)
    groups = F.filter(
        F.transform(F.split(text, GROUP_SEPARATOR), lambda g: F.trim(g)),
        lambda g: g != "",
    )
    group_form = r"^([A-Za-z]+)\[([^\]]*)\]"

    def expand_group(g: Column) -> Column:
        prefix = F.regexp_extract(g, group_form, 1)
        items = F.split(F.regexp_extract(g, group_form, 2), ",")
        return F.when(g.rlike(group_form), _expand_items(prefix, items, pad)).otherwise(F.array(g))

    def group_ok(g: Column) -> Column:
        items = F.split(F.regexp_extract(g, group_form, 2), ",")
        bracketed = g.rlike(group_form)
        return F.when(bracketed, _sound(items)).otherwise(
            ~g.contains("[") & ~g.contains("]") & ~g.contains(" ")
        )

    ok = text.isNotNull() & (F.trim(text) != "None assigned") & F.forall(groups, group_ok)
    return F.when(ok, F.flatten(F.transform(groups, expand_group)))
