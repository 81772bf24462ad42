"""Java regular expressions used by ``json_values`` and ``json_outline``.

Two techniques are used throughout. ``\\G`` anchors each match to the end of the previous one, so string
contents are never mistaken for structure. Possessive quantifiers (``*+``) and atomic groups (``(?>``)
never backtrack, so long inputs match in linear time without growing the stack.
"""

from footfall.sources.schemas import EVENT_FIELDS

# Tokens. STRING accepts any escape sequence, so use it only on text that has already been validated.
_WHITESPACE_CHARS = r" \t\r\n"
_STRING_CONTENT = r'(?>[^"\\]*(?:\\.[^"\\]*)*+)'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_LITERAL = f"{_NUMBER}|true|false|null"
STRING = f'"{_STRING_CONTENT}"'
UNESCAPED_STRING = r'"[^"\\\x00-\x1f]*"'

# A standard event has exactly the six event fields, in order, as strings without escapes. Each value is captured.
#   {"t":"view","intag":"home","evt_time":"...","Uid":"1","gender":"F","total_price":"1000"}
STANDARD_EVENT = (
    r"\A\{"
    + ",".join(f'"{name}":({UNESCAPED_STRING})' for name in EVENT_FIELDS)
    + r"\}\z"
)

# A plain event allows any scalar in those fields, plus up to twenty extra fields holding scalars
# or flat containers. It must still be minified, with no escapes or duplicate keys.
#   {"t":"view",...,"total_price":1000,"tags":["new"],"screen":{"w":720}}
_SCALAR = f"(?>{UNESCAPED_STRING}|{_LITERAL})"
_FLAT_ARRAY = rf"\[(?:{_SCALAR}(?:,(?!\])|(?=\])))*+\]"
_FLAT_OBJECT = rf"\{{(?:{UNESCAPED_STRING}:{_SCALAR}(?:,(?!\}})|(?=\}})))*+\}}"
_FLAT_VALUE = f"(?>{_SCALAR}|{_FLAT_ARRAY}|{_FLAT_OBJECT})"
_EVENT_MEMBERS = ",".join(f'"{name}":{_SCALAR}' for name in EVENT_FIELDS)
_NOT_AN_EVENT_KEY = f'(?!"(?:{"|".join(EVENT_FIELDS)})")'
_KEY_NOT_REPEATED = r"(?!.*,\1)"
_EXTRA_MEMBER = (
    f",{_NOT_AN_EVENT_KEY}({UNESCAPED_STRING}):{_FLAT_VALUE}{_KEY_NOT_REPEATED}"
)
PLAIN_EVENT = rf"(?s)\A\{{{_EVENT_MEMBERS}(?:{_EXTRA_MEMBER}){{0,20}}+\}}\z"

# Matches the next field of a plain event with its delimiters. Group 1 is the key and group 2 the value.
NEXT_PLAIN_FIELD = rf"\G[{{,]({UNESCAPED_STRING}):({_FLAT_VALUE})\}}?"

# Matches a sequence of valid tokens where each may follow the previous one. Bracket balance is not checked.
_OPTIONAL_WHITESPACE = f"[{_WHITESPACE_CHARS}]*+"
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_KEY = f"{_VALID_STRING}{_OPTIONAL_WHITESPACE}:{_OPTIONAL_WHITESPACE}"
_OPENERS = rf"(?:\[{_OPTIONAL_WHITESPACE}(?!\])|\{{{_OPTIONAL_WHITESPACE}{_KEY})*+"
_NESTED_ATOM = rf"{_OPENERS}(?>{_VALID_STRING}|{_LITERAL}|\[{_OPTIONAL_WHITESPACE}\]|\{{{_OPTIONAL_WHITESPACE}\}})[\]}}{_WHITESPACE_CHARS}]*+"
VALID_TOKEN_SEQUENCE = rf"\A{_OPTIONAL_WHITESPACE}(?=[\[{{]){_NESTED_ATOM}(?:,{_OPTIONAL_WHITESPACE}(?:{_KEY})?+{_NESTED_ATOM})*+\z"
TOP_LEVEL_SCALAR = (
    rf"\A{_OPTIONAL_WHITESPACE}(?>{_VALID_STRING}|{_LITERAL}){_OPTIONAL_WHITESPACE}\z"
)

# Group 2 captures the next bracket or comma in minified JSON, with the key and atom that follow it.
# Group 1 captures the comma alone. A BEFORE_COMMA line represents the closing bracket a comma implies.
NEXT_BRACKET = rf'(?=(,?))([\[{{,](?:{STRING}:)?+(?:{STRING}|[^"\[\]{{}},]++|\[\]|\{{\}})?+|[\]}}])'
BEFORE_COMMA = ",)"

# Matches those bracket tokens, one per line, when they form complete arrays and objects with no nesting.
_FLAT_ELEMENTS = rf"\[.*+\n(?:,\)\n,(?!{STRING}:).*+\n)*+\]"
_FLAT_MEMBERS = rf"\{{.*+\n(?:,\)\n,{STRING}:.*+\n)*+\}}"
FLAT_CONTAINERS = rf"(?d)\A(?:(?:{_FLAT_ELEMENTS}|{_FLAT_MEMBERS})\n?)*+\z"

# REDUNDANT_ESCAPE matches an escape that may have a shorter form. NEXT_ESCAPE_SEGMENT matches a run of
# such escapes, a run of other text, or an unpaired surrogate.
REDUNDANT_ESCAPE = r"(?i:\\/|\\ud[89ab]..\\ud[c-f]..|\\u(?!d[89a-f])....)"
NEXT_ESCAPE_SEGMENT = rf"{REDUNDANT_ESCAPE}{{1,1000}}+|(?:[^\\]++|\\[^u/])++|\\u...."

# Matches the next whitespace outside a string. Group 1 is the preceding text.
NEXT_UNQUOTED_WHITESPACE = (
    rf'\G((?:{STRING}|[^"{_WHITESPACE_CHARS}])*+)[{_WHITESPACE_CHARS}]++'
)
