"""Recognise SQL texts that hold a single reading statement.

Quoted texts and comments are taken out first, in one pass from left to right, so that neither a keyword nor a
semicolon inside them counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quotes: '...', "..." and $$...$$. A doubled quote reads as two texts side by side, which is the same here.
QUOTED = r"""'[^']*+'|"[^"]*+"|\$\$(?s:.*?)\$\$"""
COMMENT = r"--[^\n]*+|/\*(?s:.*?)\*/"
READING = r"^[\s(]*(?i:select|with|show|describe|desc|explain|values)\b"
# A verb before a parenthesis is a function, such as insert(text, 1, 2, 'x').
WRITING = (r"\b(?i:into|call|execute|(?:insert|update|delete|merge|create|drop|alter|truncate|grant|revoke|copy|put|remove)"
           r"\b(?!\s*\())\b")


def bare_sql(statement: Column) -> Column:
    """The statement without comments and with quoted texts emptied."""
    kept = F.regexp_replace(statement, F.lit(f"({QUOTED})|{COMMENT}"), F.lit(" $1 "))
    return F.regexp_replace(kept, F.lit(QUOTED), F.lit("''"))


def refusal(statement: Column) -> Column:
    """Why a text must not be sent to a service that is only read from; null if it is a single reading statement.

    A backslash before a quote ends the text in some dialects and not in others, so such statements are refused.
    """
    bare = F.regexp_replace(bare_sql(statement), F.lit(r"[\s;]+$"), F.lit(""))
    open_part = F.rlike(F.replace(bare, F.lit("''"), F.lit("")), F.lit(r"""['"]|/\*|\$\$"""))
    return (F.when(statement.isNull() | (F.trim(bare) == ""), "empty")
            .when(F.contains(statement, F.lit("\\'")) | F.contains(statement, F.lit('\\"')), "ambiguous_quote")
            .when(open_part, "unclosed_quote_or_comment")
            .when(F.contains(bare, F.lit(";")), "several_statements")
            .when(~F.rlike(bare, F.lit(READING)) | F.rlike(bare, F.lit(WRITING)), "not_reading"))
