"""Key rules on links, as native Spark column expressions.

A link is read as ``scheme://host[:port]/path?query#fragment``. Three rules turn
links into video keys:

- Rule P (primary): the link's host, without port and with case kept, must be
  exactly the watch host; the key is the first query parameter named ``v``,
  percent-decoded with ``+`` as a space and kept whole.
- Rule H (harvest, host form): rule P's key cut to the key length.
- Rule S (harvest, short form): a link containing the short-link mark anywhere
  gives its path, percent-decoded with ``+`` kept, with every ``/`` removed and
  cut to the key length.

A link with a space, a control character or a ``%`` not followed by two hex
digits is invalid: it never qualifies under rule P and gives a NULL key under
rule S. Everything here stays inside the JVM (no Python UDF), so it runs inside
whole-stage code generation on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values the key rules are defined by.
WATCH_HOST = "www.youtube.com"  # the only host whose v parameter rule P accepts
SHORT_LINK_MARK = "youtu.be/"  # marks a short link wherever it appears in the text
KEY_PARAM = "v"  # query parameter that carries the key on watch links
KEY_LENGTH = 11  # length of a video key; rules H and S cut keys to it

# Links with a space, a control character or a broken percent escape are invalid.
INVALID_LINK_RE = r"[\x00-\x20\x7f-\x9f]|%(?![0-9A-Fa-f]{2})"
# scheme://authority path ?query #fragment; groups: 1 scheme, 2 authority, 3 path, 5 query.
LINK_RE = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?([^#]*))?(#.*)?$"
SCHEME_RE = r"^[A-Za-z][A-Za-z0-9+.\-]*://"
# Host part of an authority: drop user information and port.
HOST_RE = r"^(?:[^@]*@)?([^:]*)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_invalid(link) -> Column:
    """True for a link with a space, control character or bad percent escape."""
    return _col(link).rlike(INVALID_LINK_RE)


def has_scheme(link) -> Column:
    return _col(link).rlike(SCHEME_RE)


def link_host(link) -> Column:
    """Host of a link with a scheme, without port, case kept; '' when there is none."""
    authority = F.regexp_extract(_col(link), LINK_RE, 2)
    return F.regexp_extract(authority, HOST_RE, 1)


def link_query(link) -> Column:
    return F.regexp_extract(_col(link), LINK_RE, 5)


def link_path(link) -> Column:
    """Path of a link; a link without a scheme is all path up to '?' or '#'."""
    c = _col(link)
    return F.when(has_scheme(c), F.regexp_extract(c, LINK_RE, 3)).otherwise(
        F.regexp_extract(c, r"(?s)^([^?#]*)", 1)
    )


def query_param(query, name: str = KEY_PARAM) -> Column:
    """Value of the first parameter called ``name``, decoded with '+' as a space.

    NULL when no parameter has that name or the first one has no '='; '' when empty.
    """
    q = _col(query)
    present = q.rlike(rf"(^|&){name}(=|&|$)")
    with_eq = F.regexp_extract(q, rf"(?:^|&){name}(=[^&]*)?(?:&|$)", 1)
    return F.when(present & (with_eq != ""), F.try_url_decode(F.substring(with_eq, 2, 1 << 30)))


def qualifies_primary(link, host: str = WATCH_HOST) -> Column:
    """Rule P's filter: a valid link whose host is exactly ``host``. Never NULL."""
    c = _col(link)
    return F.coalesce(
        c.isNotNull() & ~is_invalid(c) & has_scheme(c) & (link_host(c) == F.lit(host)),
        F.lit(False),
    )


def primary_key(link, param: str = KEY_PARAM) -> Column:
    """Rule P's key of a qualifying link (apply together with ``qualifies_primary``)."""
    return query_param(link_query(link), param)


def harvest_host_key(link, length: int = KEY_LENGTH) -> Column:
    """Rule H's key: rule P's key cut to ``length`` characters."""
    return F.substring(primary_key(link), 1, length)


def is_short_link(link, mark: str = SHORT_LINK_MARK) -> Column:
    """Rule S's filter: the mark appears anywhere in the link, case-sensitively. Never NULL."""
    return F.coalesce(_col(link).contains(mark), F.lit(False))


def short_link_key(link, length: int = KEY_LENGTH) -> Column:
    """Rule S's key: decoded path ('+' kept) without slashes, cut; NULL for invalid links."""
    c = _col(link)
    decoded = F.try_url_decode(F.replace(link_path(c), F.lit("+"), F.lit("%2B")))
    key = F.substring(F.replace(decoded, F.lit("/"), F.lit("")), 1, length)
    return F.when(~is_invalid(c), key)


def primary_reject_reason(link, host: str = WATCH_HOST, param: str = KEY_PARAM) -> Column:
    """First check of rule P that a link fails, or 'accepted'."""
    c = _col(link)
    key = primary_key(c, param)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(is_invalid(c), F.lit("invalid"))
        .when(~has_scheme(c) | (link_host(c) != F.lit(host)), F.lit("other_host"))
        .when(key.isNull(), F.lit("no_v"))
        .when(key == "", F.lit("empty_v"))
        .otherwise(F.lit("accepted"))
    )


def key_shape(key, length: int = KEY_LENGTH) -> Column:
    """Shape class of a non-NULL key: empty, long, short, ok or bad_chars."""
    k = _col(key)
    n = F.char_length(k)
    return (
        F.when(n == 0, F.lit("empty"))
        .when(n > length, F.lit("long"))
        .when(n < length, F.lit("short"))
        .when(k.rlike(r"^[A-Za-z0-9_\-]+\z"), F.lit("ok"))
        .otherwise(F.lit("bad_chars"))
    )


# The same rules as DuckDB SQL expression text, used by the SQL statements that
# check the queries. Each function takes the SQL text of the link expression.
_SQL_SCHEME = "'^[A-Za-z][A-Za-z0-9+.\\-]*://'"


def sql_invalid(u: str) -> str:
    return (f"(regexp_matches({u}, '[\\x00-\\x20\\x7f-\\x{{9f}}]') OR "
            f"regexp_matches({u}, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)'))")


def sql_has_scheme(u: str) -> str:
    return f"regexp_matches({u}, {_SQL_SCHEME})"


def sql_host(u: str) -> str:
    auth = f"regexp_extract({u}, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1)"
    return f"regexp_extract({auth}, '^(?:[^@]*@)?([^:]*)', 1)"


def sql_qualifies(u: str) -> str:
    return (f"coalesce({u} IS NOT NULL AND NOT {sql_invalid(u)} AND {sql_has_scheme(u)} "
            f"AND {sql_host(u)} = '{WATCH_HOST}', false)")


def sql_primary_key(u: str) -> str:
    q = f"regexp_extract({u}, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*[^?#]*\\?([^#]*)', 1)"
    eq = f"regexp_extract({q}, '(^|&)v(=[^&]*)?(&|$)', 2)"
    return f"(CASE WHEN regexp_matches({q}, '(^|&)v(=|&|$)') AND {eq} <> '' THEN url_decode(substr({eq}, 2)) END)"


def sql_short(u: str) -> str:
    return f"coalesce(contains({u}, '{SHORT_LINK_MARK}'), false)"


def sql_short_key(u: str) -> str:
    path = (f"(CASE WHEN {sql_has_scheme(u)} THEN regexp_extract({u}, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1) "
            f"ELSE regexp_extract({u}, '^([^?#]*)', 1) END)")
    return (f"(CASE WHEN NOT {sql_invalid(u)} THEN "
            f"substr(replace(url_decode(replace({path}, '+', '%2B')), '/', ''), 1, {KEY_LENGTH}) END)")
