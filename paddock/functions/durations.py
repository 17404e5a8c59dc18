"""Duration texts to seconds, as native Column expressions.

Lap times, pit-stop durations and qualifying times arrive as text such as
``1:13.055`` or ``24.516``. The project's duration rule is:

- exactly one ``:`` and exactly one ``.`` after it: ``m:s.f`` gives
  ``m * 60 + s + f / 1000``;
- no ``:`` and exactly one ``.``: ``s.f`` gives ``s + f / 1000``;
- any other shape, or a part that is not a number, gives NULL.

The fraction is always divided by 1000, so ``24.5`` is 24.005 by design; a
signed minute or second part keeps its sign (``-1.500`` is -0.5).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional sign and exponent, and the same without a dot.
NUMBER = r"[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
WHOLE_NUMBER = r"[+-]?[0-9]+(?:[eE][+-]?[0-9]+)?"
# Both duration shapes at once: an optional minute part before ':', then seconds '.' fraction.
DURATION_PATTERN = rf"^(?:({NUMBER}):)?({WHOLE_NUMBER})[.]({WHOLE_NUMBER})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(text: Column | str) -> Column:
    """Seconds of a duration text under the project's duration rule (NULL in, NULL out).

    Almost every value is all digits (``1:13.055`` or ``24.516``); those are
    recognised without a regular expression, from the characters left after
    removing digits and the positions of ``:`` and ``.``, and split with
    ``substring_index``. Only other values (signs, exponents, decimal minutes,
    junk) reach the full pattern.
    """
    t = _col(text)
    shape = F.translate(t, "0123456789", "")
    colon = F.locate(":", t)
    dot = F.locate(".", t)
    length = F.length(t)
    digits_minutes = (shape == ":.") & (colon > 1) & (dot > colon + 1) & (dot < length)
    digits_seconds = (shape == ".") & (dot > 1) & (dot < length)
    after = F.substring_index(t, ":", -1)
    minutes_value = (
        F.substring_index(t, ":", 1).cast("double") * 60
        + F.substring_index(after, ".", 1).cast("double")
        + F.substring_index(after, ".", -1).cast("double") / 1000
    )
    seconds_value = (
        F.substring_index(t, ".", 1).cast("double") + F.substring_index(t, ".", -1).cast("double") / 1000
    )
    m = F.regexp_extract(t, DURATION_PATTERN, 1)
    s = F.regexp_extract(t, DURATION_PATTERN, 2).try_cast("double")
    f = F.regexp_extract(t, DURATION_PATTERN, 3).try_cast("double")
    general_value = F.when(m == "", s + f / 1000).otherwise(m.try_cast("double") * 60 + s + f / 1000)
    return (
        F.when(digits_minutes, minutes_value)
        .when(digits_seconds, seconds_value)
        .when(t.rlike(DURATION_PATTERN), general_value)
        .otherwise(F.lit(None).cast("double"))
    )
