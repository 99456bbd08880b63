"""Operators that prepare a text corpus for training language models.

They read the `doc_id` (integer) and `text` columns of a documents table, and some also read `lang` or `source`.
Unless an operator documents otherwise:

- It reads no other column, so extra columns may have any name.
- It returns one row per input row, including duplicates, and a null `doc_id` stays null.
- Null text is treated as an empty string, and text is never truncated.
- Empty input produces empty output.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
