"""Strict and lenient decoding of JSON messages as Spark column expressions.

A message is parsed once into a VARIANT.  The variant keeps every token's kind
(object, array, string, number, boolean, null) and every object's key set, so
the checks that a strict object mapper makes -- unknown names, wrong token
kinds, integer range, required fields -- become plain expressions over the
variant, evaluated inside Spark's generated code with no Python in the path.

One detail needs a second look at the text: a number given to a string field
must keep its source text (``12345678.90`` stays ``"12345678.90"``), and a
variant normalises numbers.  Only for rows that have such a number, the text
is parsed a second time after every bare number token has been wrapped in
quotes; string fields then read from that copy.

Most messages have a plain shape: every name declared, text fields holding
strings, integer fields holding integers or digit strings.  A pattern over the
text (strict mode) or the variant's schema (lenient mode) recognises them, and
they are read as one struct.  Only the others go through the per-field checks,
which are one conditional expression: plain messages neither evaluate them nor
carry their intermediate values from stage to stage.

Strict mode follows standard JSON (double quotes only, no comments, no leading
zeros, no NaN) and reports why a message fails.  Lenient mode accepts single
quotes, unquoted names and comments, ignores undeclared fields and simply
drops the messages it cannot map.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.schemas import Node

# Bare JSON number tokens in standard JSON text.  Each match carries everything
# from the previous match up to the next number (strings are skipped whole), so
# ``$1"$2"`` wraps the number in quotes and leaves all else unchanged.
STRICT_NUMBER_TOKEN = r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"\-0-9]++)*+)(-?[0-9][0-9.eE+\-]*+)'

# The same for relaxed syntax: single-quoted strings, comments and unquoted
# names (which may contain digits) are skipped whole as well.
RELAXED_NUMBER_TOKEN = (
    r"(?s)\G((?:"
    r'"(?:[^"\\]++|\\.)*+"'
    r"|'(?:[^'\\]++|\\.)*+'"
    r"|/\*(?:[^*]++|\*(?!/))*+\*/"
    r"|//[^\r\n]*+"
    r"|[A-Za-z_$][A-Za-z0-9_$]*+"
    r"|/(?![*/])"
    r"|[^\"'/A-Za-z_$\-0-9]++"
    r")*+)(-?[0-9][0-9.eE+\-]*+)"
)
QUOTE_NUMBER = '$1"$2"'

# Parts of the text of plain messages.  All repeats are possessive, so that long
# texts take no stack; halves of surrogate pairs are left to the full checks.
_GAP = r"[ \t\r\n]*+"
_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_STRING = f'"{_UNESCAPED}' + r'(?:\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])[0-9a-fA-F]{4})' + _UNESCAPED + ')*+"'
_INTEGER = r"(?:0|-?[1-9][0-9]{0,17}+)"
_NUMBER = r"-?(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,18}+)?+"
_LONGEST_PLAIN = 1_000_000

# Parser options for lenient mode: single quotes, unquoted names and comments
# are accepted; everything else must be standard JSON.
RELAXED_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowComments": "true",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# Session setting that makes a repeated object name keep its last value.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_INT_TYPES = {"int": "int", "long": "bigint"}
# "$" would also match before a final line feed
_INT_TEXT = r"^-?[0-9]+\z"
# Strict mode trims the text first (white space and control characters, as the cast does).
_TRIMMED_INT_TEXT = r"^[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*\z"
_BLANK = r"^[\x00-\x20]*\z"


def keep_last_duplicate_keys(spark) -> None:
    """Make repeated JSON names keep their last value, as object mappers do."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def _json_path(path: tuple[str, ...]) -> str:
    return "$" + "".join("." + p for p in path)


def plain_shape_pattern(node: Node) -> str:
    """A pattern for ``schema_of_variant`` of documents that need no slow checks.

    It accepts exactly the documents whose names are all declared, whose
    objects are objects or null, whose text fields hold strings, booleans or
    null, whose integer fields hold strings, integers or null, and whose list
    fields hold lists of strings.  Fields are listed in byte order of their
    names, each one optional.
    """
    def obj(n: Node) -> str:
        parts = []
        for c in sorted(n.children, key=lambda c: c.name.encode("utf-8")):
            parts.append(f"(?:{re.escape(c.name)}: {kind(c)}(?:, |(?=>)))?")
        return "OBJECT<" + "".join(parts) + ">"

    def kind(c: Node) -> str:
        if c.kind == "object":
            return f"(?:{obj(c)}|VOID)"
        if c.kind == "string":
            return "(?:STRING|BOOLEAN|VOID)"
        if c.kind in _INT_TYPES:
            return "(?:STRING|BIGINT|VOID)"
        return "(?:ARRAY<(?:STRING|VOID)>|VOID)"

    return "^" + obj(node) + "$"


def plain_text_pattern(node: Node, number: str = _NUMBER) -> str:
    """A pattern for the text of documents that need no slow checks.

    It accepts standard JSON only: all names declared, in any order, objects
    or null for objects, strings, numbers or null in text fields, strings,
    integers or null in integer fields, and lists of strings and nulls, or
    null, in list fields.  ``number`` is the pattern of numbers in text fields.
    """
    def items(item: str) -> str:
        return f"{_GAP}(?:{item}{_GAP}(?:,{_GAP}{item}{_GAP})*+)?+"

    def obj(n: Node) -> str:
        names: dict[str, list[str]] = {}
        for c in n.children:
            names.setdefault(value(c), []).append(re.escape(c.name))
        fields = "|".join(f'"(?:{"|".join(own)})"{_GAP}:{_GAP}{v}' for v, own in names.items())
        return r"\{" + items(f"(?:{fields})") + r"\}"

    def value(c: Node) -> str:
        if c.kind == "object":
            return f"(?:null|{obj(c)})"
        if c.kind == "strings":
            return r"(?:\[" + items(f"(?:{_STRING}|null)") + r"\]|null)"
        return f"(?:{_STRING}|{number if c.kind == 'string' else _INTEGER}|null)"

    return r"\A" + _GAP + obj(node) + _GAP + r"\z"


def plain_struct_type(node: Node) -> str:
    """Spark type that reads a plain document in one cast (integer fields as their text)."""
    def t(c: Node) -> str:
        if c.kind == "object":
            return "struct<" + ", ".join(f"`{k.name}`: {t(k)}" for k in c.children) + ">"
        return "array<string>" if c.kind == "strings" else "string"
    return t(node)


@dataclass
class _Leaf:
    path: tuple[str, ...]
    node: Node
    col: str


@dataclass
class _Obj:
    path: tuple[str, ...]
    node: Node
    col: str


class EnvelopeDecoder:
    """Builds the decoding stages for one document schema and one mode."""

    def __init__(self, root: Node, strict: bool, required: tuple[str, ...] = ("data",),
                 defaults: dict[str, int] | None = None, prefix: str = "__dec", plain_path: bool = True,
                 plain_shape: Node | None = None, empty_as_null_objects: bool = False):
        self.root = root
        self.strict = strict
        # Documents of this shape skip the per-field checks (see plain_shape_pattern);
        # lenient decoding may list fields it ignores, such as the change-event header.
        self.plain_path = plain_path
        # Read "" given for an object or a list as null instead of a wrong kind.
        self.empty_as_null_objects = empty_as_null_objects
        self.plain_shape = plain_shape or root
        self.required = required
        self.defaults = defaults or {}
        self.p = prefix
        self._stages: dict[str, list[list[Column]]] = {}
        self._drops: dict[tuple[str, int], list[str]] = {}
        self.objects: list[_Obj] = []
        self.leaves: list[_Leaf] = []
        self._index(root, ())
        names = [lf.node.name for lf in self.leaves]
        if len(set(names)) != len(names):
            raise ValueError("leaf names must be unique to flatten the record")

    def _index(self, node: Node, path: tuple[str, ...]) -> None:
        obj = _Obj(path, node, f"{self.p}_o{len(self.objects)}")
        self.objects.append(obj)
        for c in node.children:
            cp = path + (c.name,)
            if c.kind == "object":
                self._index(c, cp)
            else:
                self.leaves.append(_Leaf(cp, c, f"{self.p}_l{len(self.leaves)}"))

    # column names of intermediate stages
    def _c(self, name: str) -> str:
        return f"{self.p}_{name}"

    def _obj(self, path: tuple[str, ...]) -> _Obj:
        for o in self.objects:
            if o.path == path:
                return o
        raise KeyError(path)

    # ------------------------------------------------------------------ SQL text
    # The stages are written as SQL expressions: one ``expr`` per column keeps
    # building them cheap, and the plan is the same as with column functions.

    def _parse_sql(self, text_sql: str) -> str:
        if self.strict:
            return f"try_parse_json({text_sql})"
        opts = ", ".join(f"{_lit(k)}, {_lit(v)}" for k, v in RELAXED_OPTIONS.items())
        return f"from_json({text_sql}, 'variant', map({opts}))"

    def _quoted_sql(self, text_sql: str) -> str:
        pattern = STRICT_NUMBER_TOKEN if self.strict else RELAXED_NUMBER_TOKEN
        return self._parse_sql(f"regexp_replace({text_sql}, {_lit(pattern)}, {_lit(QUOTE_NUMBER)})")

    def apply(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add decode columns to ``df``; ``text_col`` holds the message text.

        Adds one column per schema leaf (named after the leaf), one
        ``has_<object>`` flag per nested object, and, in strict mode, the
        ``__dec_code`` and ``__dec_trace`` columns; in lenient mode
        ``__dec_keep``.  Intermediate columns are dropped.  In strict mode a
        failed message has null fields and flags.

        The column expressions depend only on the schema and the text column,
        so they are built once per decoder and reused for every input.
        """
        stages = self._stages.get(text_col)
        if stages is None:
            stages = [[F.expr(sql).alias(name) for name, sql in stage] for stage in self._build(text_col)]
            self._stages[text_col] = stages
        for i, cols in enumerate(stages):
            df = df.select("*", *cols)
            done = self._drops.get((text_col, i))
            if done:
                df = df.drop(*done)
        keep = [c for c in df.columns if not c.startswith(self.p) or c in self._outputs()]
        return df.select(*[F.col(f"`{c}`") for c in keep])

    def _outputs(self) -> tuple[str, ...]:
        if self.strict:
            return (self._c("code"), self._c("trace"))
        return (self._c("keep"),)

    def _plain(self, path: tuple[str, ...]) -> str:
        """A field of the plain-document struct."""
        return _q(self._c("fs")) + "".join("." + _q(p) for p in path)

    def _empty_text(self, node: str, kind: str) -> str:
        """True for the empty string when "" stands for null in objects and lists."""
        if not self.empty_as_null_objects:
            return "false"
        return f"coalesce({kind} = 'STRING' AND try_variant_get({node}, '$', 'string') = '', false)"

    def _build(self, text_col: str) -> list[list[tuple[str, str]]]:
        v, fs, fast, checked = (self._c(n) for n in ("v", "fs", "fast", "checked"))
        V, FS, FAST, CHECKED = (_q(n) for n in (v, fs, fast, checked))
        text = _q(text_col)
        ints = [lf for lf in self.leaves if lf.node.kind in _INT_TYPES]
        parse = self._parse_sql(text)
        plain_type = plain_struct_type(self.root)
        stages: list[list[tuple[str, str]]] = []
        # Plain documents (most of them) are read as one struct.
        if not self.plain_path:
            stages.append([(fs, f"CAST(NULL AS {plain_type})")])
        elif self.strict:
            stages.append([(fs, f"from_json({self._plain_text_sql(text)}, {_lit(plain_type)})")])
        else:
            shape = _lit(plain_shape_pattern(self.plain_shape))
            stages.append([(v, parse)])
            stages.append([(fs, f"CASE WHEN {V} IS NOT NULL AND schema_of_variant({V}) RLIKE {shape} "
                                f"THEN try_variant_get({V}, '$', {_lit(plain_type)}) END")])
        parsed = self.plain_path and not self.strict
        # Their integers, and whether nothing is wrong with them.
        stages.append([(lf.col + "p", self._integer_text_sql(lf, self._plain(lf.path))) for lf in ints])
        right = [f"{FS} IS NOT NULL", *[f"{self._plain((r,))} IS NOT NULL" for r in self.required],
                 *[f"({self._plain(lf.path)} IS NULL OR {_q(lf.col + 'p')} IS NOT NULL)" for lf in ints]]
        stages.append([(fast, " AND ".join(right))])
        # All others are parsed into a variant and go through the per-field checks.
        if not parsed:
            stages.append([(v, f"CASE WHEN NOT {FAST} THEN {parse} END")])
        stages.append([(checked, f"CASE WHEN NOT {FAST} AND {V} IS NOT NULL THEN {self._checked_sql(text)} END")])
        self._drops[(text_col, len(stages) - 1)] = [v]
        # Values and flags from either way; what is neither plain nor checked could not be parsed.
        out = []
        for lf in self.leaves:
            plain = self._plain(lf.path)
            if lf.node.kind in _INT_TYPES:
                plain = _q(lf.col + "p")
                if lf.node.name in self.defaults:
                    plain = (f"CASE WHEN {plain} IS NULL AND {self._plain(lf.path[:-1])} IS NOT NULL "
                             f"THEN {int(self.defaults[lf.node.name])} ELSE {plain} END")
            out.append((lf.node.name, f"CASE WHEN {FAST} THEN {plain} ELSE {CHECKED}.{_q(lf.node.name)} END"))
        for o in self.objects[1:]:
            name = _flag_name(o)
            flag = f"{CHECKED}.{_q(name)}" if self.strict else f"coalesce({CHECKED}.{_q(name)}, false)"
            out.append((name, f"CASE WHEN {FAST} THEN {self._plain(o.path)} IS NOT NULL ELSE {flag} END"))
        if self.strict:
            code, trace = self._outputs()
            unread = f"NOT {FAST} AND {CHECKED} IS NULL"
            out.append((code, f"CASE WHEN {text} IS NULL THEN 'NULL_VALUE' WHEN {unread} THEN 'MALFORMED_JSON' "
                              f"ELSE {CHECKED}.{_q(code)} END"))
            out.append((trace, f"CASE WHEN {unread} THEN {_EMPTY} ELSE {CHECKED}.{_q(trace)} END"))
        else:
            out += [(name, f"{FAST} OR coalesce({CHECKED}.{_q(name)}, false)") for name in self._outputs()]
        stages.append(out)
        self._drops[(text_col, len(stages) - 1)] = [fs, fast, checked, *[lf.col + "p" for lf in ints]]
        return stages

    def _plain_text_sql(self, text: str) -> str:
        """The text of a plain document, else null; numbers that reading would rewrite are quoted."""
        exact, any_number = (_lit(plain_text_pattern(self.plain_shape, n)) for n in (_INTEGER, _NUMBER))
        quoted = f"regexp_replace({text}, {_lit(STRICT_NUMBER_TOKEN)}, {_lit(QUOTE_NUMBER)})"
        return (f"CASE WHEN octet_length({text}) > {_LONGEST_PLAIN} THEN NULL WHEN {text} RLIKE {exact} THEN {text} "
                f"WHEN {text} RLIKE {any_number} THEN {quoted} END")

    def _checked_sql(self, text: str) -> str:
        """The record and verdict of a parsed document of any shape, as one struct."""
        v, v2 = self._c("v"), self._c("v2")
        V, V2 = _q(v), _q(v2)
        steps: list[list[tuple[str, str]]] = [[(v, V)]]
        # Object nodes as maps (for key sets) and variants; leaf children as one struct.
        nodes = []
        for o in self.objects:
            jp = _lit(_json_path(o.path))
            nodes.append((o.col + "m", f"try_variant_get({V}, {jp}, 'map<string,variant>')"))
            nodes.append((o.col + "n", f"try_variant_get({V}, {jp}, 'variant')" if o.path else V))
            leaves = [c for c in o.node.children if c.kind != "object"]
            if leaves:
                fields = ", ".join(f"`{c.name}`: variant" for c in leaves)
                nodes.append((o.col + "s", f"try_variant_get({V}, {jp}, {_lit('struct<' + fields + '>')})"))
        steps.append(nodes)
        steps.append([(lf.col + "n", f"{_q(self._obj(lf.path[:-1]).col + 's')}.{_q(lf.node.name)}")
                      for lf in self.leaves])
        # Token kinds of leaves and of list elements.
        kinds = []
        for lf in self.leaves:
            n = _q(lf.col + "n")
            kinds.append((lf.col + "k", f"schema_of_variant({n})"))
            if lf.node.kind == "strings":
                kinds.append((lf.col + "ek",
                              f"transform(try_variant_get({n}, '$', 'array<variant>'), e -> schema_of_variant(e))"))
        steps.append(kinds)
        # Integer values, per-leaf verdicts, the optional second parse.
        verdicts = []
        need = []
        for lf in self.leaves:
            n, k = _q(lf.col + "n"), _q(lf.col + "k")
            if lf.node.kind in _INT_TYPES:
                val, bad = self._integer_sql(lf, n, k)
                verdicts += [(lf.col + "v", val), (lf.col + "bad", bad)]
            elif lf.node.kind == "string":
                verdicts.append((lf.col + "bad", f"coalesce({_container_sql(k)}, false)"))
                need.append(f"coalesce({_number_sql(k)}, false)")
            else:
                need.append(f"coalesce(exists({_q(lf.col + 'ek')}, e -> {_number_sql('e')}), false)")
        need_sql = " OR ".join(need) if need else "false"
        verdicts.append((v2, f"CASE WHEN ({need_sql}) AND {V} IS NOT NULL THEN {self._quoted_sql(text)} END"))
        steps.append(verdicts)
        # The offending paths and the verdict.
        steps.append(self._verdict_lists_sql())
        code, verdict = self._verdict_sql()
        if code:
            steps.append(code)
        # Values and flags.
        out = []
        for lf in self.leaves:
            n, k = _q(lf.col + "n"), _q(lf.col + "k")
            jp = _lit(_json_path(lf.path))
            if lf.node.kind in _INT_TYPES:
                out.append((lf.node.name, _q(lf.col + "v")))
            elif lf.node.kind == "string":
                out.append((lf.node.name, f"CASE WHEN {_number_sql(k)} THEN try_variant_get({V2}, {jp}, 'string') "
                                          f"ELSE try_variant_get({n}, '$', 'string') END"))
            else:
                ek = _q(lf.col + "ek")
                out.append((lf.node.name, f"CASE WHEN coalesce(exists({ek}, e -> {_number_sql('e')}), false) "
                                          f"THEN try_variant_get({V2}, {jp}, 'array<string>') "
                                          f"ELSE try_variant_get({n}, '$', 'array<string>') END"))
        out += [(_flag_name(o), f"{_q(o.col + 'm')} IS NOT NULL") for o in self.objects[1:]]
        if self.strict:
            out = [(name, f"CASE WHEN {_q(self._c('code'))} IS NULL THEN {sql} END") for name, sql in out]
        return self._in_steps(steps, out + verdict)

    def _in_steps(self, steps: list[list[tuple[str, str]]], result: list[tuple[str, str]]) -> str:
        """One expression for named values that build on those of earlier steps, each evaluated once.

        SQL has no local names within an expression, so every step is the only
        element of an array, and a lambda over it reads the step's values.
        """
        where: dict[str, str] = {}

        def struct(values: list[tuple[str, str]]) -> str:
            fields = ", ".join(f"{_lit(name)}, {sql}" for name, sql in values)
            return "named_struct(" + re.sub(r"`(\w+)`", lambda m: where.get(m[1], m[0]), fields) + ")"

        opened = ""
        for i, step in enumerate(steps):
            var = _q(f"{self.p}_step{i}")
            opened += f"transform(array({struct(step)}), {var} -> "
            where.update({name: f"{var}.{_q(name)}" for name, _ in step})
        return opened + struct(result) + ")[0]" * len(steps)

    def _integer_text_sql(self, lf: _Leaf, s: str) -> str:
        """The integer that a text holds; null if it holds none or it does not fit."""
        pattern = _TRIMMED_INT_TEXT if self.strict else _INT_TEXT
        return f"CASE WHEN {s} RLIKE {_lit(pattern)} THEN try_cast({s} AS {_INT_TYPES[lf.node.kind]}) END"

    def _integer_sql(self, lf: _Leaf, n: str, k: str) -> tuple[str, str]:
        t = _INT_TYPES[lf.node.kind]
        s = f"try_variant_get({n}, '$', 'string')"
        as_text = self._integer_text_sql(lf, s)
        as_number = f"try_variant_get({n}, '$', '{t}')"
        if self.strict:
            # integers, signed digit strings, fractions truncated toward zero; a blank text is null
            val = (f"CASE WHEN {k} = 'STRING' THEN {as_text} "
                   f"WHEN {_number_sql(k)} THEN {as_number} END")
            bad = (f"coalesce({k} = 'BOOLEAN' OR {_container_sql(k)} OR ({_number_sql(k)} AND {as_number} IS NULL) "
                   f"OR ({k} = 'STRING' AND NOT {s} RLIKE {_lit(_BLANK)} AND ({as_text}) IS NULL), false)")
        else:
            # integers or digit strings only; anything else drops the message
            val = f"CASE WHEN {k} = 'STRING' THEN {as_text} WHEN {k} = 'BIGINT' THEN {as_number} END"
            bad = f"coalesce(NOT ({k} IS NULL OR {k} = 'VOID') AND ({val}) IS NULL, false)"
            if lf.node.name in self.defaults:
                present = f"{_q(self._obj(lf.path[:-1]).col + 'm')} IS NOT NULL"
                val = (f"CASE WHEN ({n} IS NULL OR is_variant_null({n})) AND {present} "
                       f"THEN {int(self.defaults[lf.node.name])} ELSE {val} END")
        return f"CAST({val} AS {t})", bad

    def _verdict_lists_sql(self) -> list[tuple[str, str]]:
        """Offending paths per reason, each computed once per row."""
        root = self.objects[0]
        root_m, root_n = _q(root.col + "m"), _q(root.col + "n")
        root_is_obj = f"({root_m} IS NOT NULL)"
        root_null = f"is_variant_null({root_n})"
        empty = _EMPTY
        # type mismatches: the root or an object node of the wrong kind, leaves of the wrong kind
        mismatch = [f"CASE WHEN NOT {root_is_obj} AND NOT {root_null} THEN '$' END"]
        for o in self.objects[1:]:
            on = _q(o.col + "n")
            wrong = f"NOT ({on} IS NULL OR is_variant_null({on})) AND {_q(o.col + 'm')} IS NULL"
            if self.empty_as_null_objects:
                wrong += f" AND NOT {self._empty_text(on, f'schema_of_variant({on})')}"
            mismatch.append(f"CASE WHEN {wrong} THEN {_lit(_json_path(o.path))} END")
        elem_paths = []
        for lf in self.leaves:
            jp = _json_path(lf.path)
            if lf.node.kind == "strings":
                n, k, ek = _q(lf.col + "n"), _q(lf.col + "k"), _q(lf.col + "ek")
                arr_ok = f"({k} IS NULL OR {k} = 'VOID' OR startswith({k}, 'ARRAY') OR {self._empty_text(n, k)})"
                mismatch.append(f"CASE WHEN NOT {arr_ok} THEN {_lit(jp)} END")
                elem_paths.append(
                    f"CASE WHEN coalesce(exists({ek}, e -> {_container_sql('e')}), false) "
                    f"THEN filter(transform({ek}, (e, i) -> CASE WHEN {_container_sql('e')} "
                    f"THEN format_string({_lit(jp + '[%d]')}, i) END), x -> x IS NOT NULL) ELSE {empty} END")
            else:
                mismatch.append(f"CASE WHEN {_q(lf.col + 'bad')} THEN {_lit(jp)} END")
        mismatches = f"filter(array({', '.join(mismatch)}), x -> x IS NOT NULL)"
        if elem_paths:
            mismatches = f"concat({mismatches}, {', '.join(elem_paths)})"
        missing = [f"CASE WHEN {root_null} OR ({root_is_obj} AND "
                   f"({_q(self._obj((r,)).col + 'n')} IS NULL OR is_variant_null({_q(self._obj((r,)).col + 'n')}))) "
                   f"THEN {_lit(_json_path((r,)))} END" for r in self.required]
        cols = [(self._c("rootobj"), root_is_obj),
                (self._c("mismatch"), f"array_sort({mismatches})"),
                (self._c("missing"), f"filter(array({', '.join(missing)}), x -> x IS NOT NULL)")]
        if self.strict:
            unknown = []
            for o in self.objects:
                declared = ", ".join(_lit(c.name) for c in o.node.children)
                keys = f"array_except(map_keys({_q(o.col + 'm')}), array({declared}))"
                prefix = _lit(_json_path(o.path) + ".")
                unknown.append(f"CASE WHEN size({keys}) > 0 THEN transform({keys}, kk -> concat({prefix}, kk)) "
                               f"ELSE {empty} END")
            cols.append((self._c("unknown"), f"array_sort(concat({', '.join(unknown)}))"))
        return cols

    def _verdict_sql(self) -> tuple[list[tuple[str, str]], list[tuple[str, str]]]:
        """The reason code, and the verdict columns that may build on it."""
        mismatch, missing = (_q(self._c(n)) for n in ("mismatch", "missing"))
        if not self.strict:
            keep = f"{_q(self._c('rootobj'))} AND size({mismatch}) = 0 AND size({missing}) = 0"
            return [], [(self._c("keep"), keep)]
        unknown = _q(self._c("unknown"))
        code = (f"CASE WHEN size({unknown}) > 0 THEN 'UNKNOWN_FIELD' WHEN size({mismatch}) > 0 THEN 'TYPE_MISMATCH' "
                f"WHEN size({missing}) > 0 THEN 'MISSING_REQUIRED' END")
        c = _q(self._c("code"))
        trace = (f"CASE WHEN {c} = 'UNKNOWN_FIELD' THEN {unknown} WHEN {c} = 'TYPE_MISMATCH' THEN {mismatch} "
                 f"WHEN {c} = 'MISSING_REQUIRED' THEN {missing} WHEN {c} IS NOT NULL THEN {_EMPTY} END")
        return [(self._c("code"), code)], [(self._c("code"), c), (self._c("trace"), trace)]


_EMPTY = "CAST(array() AS array<string>)"


def _q(name: str) -> str:
    """A quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    """A SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _flag_name(o: _Obj) -> str:
    """Name of the column that tells whether a nested object is there."""
    return "has_header" if o.path[-1] == "ChangeEventHeader" else "has_" + o.path[-1].lower()


def _container_sql(kind: str) -> str:
    return f"(startswith({kind}, 'OBJECT') OR startswith({kind}, 'ARRAY'))"


def _number_sql(kind: str) -> str:
    return (f"({kind} IS NOT NULL AND NOT ({kind} IN ('STRING', 'BOOLEAN', 'VOID') "
            f"OR startswith({kind}, 'OBJECT') OR startswith({kind}, 'ARRAY')))")
