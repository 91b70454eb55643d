"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Unless an operator's docstring says otherwise:

* Only ``doc_id`` and ``text`` are read, so other columns may have any name or content.
* Null text is treated as empty, long text is never truncated, and empty input produces empty output.
* Invalid UTF-8 bytes are decoded as U+FFFD.
* Per-document operators return one result per input row, including duplicate rows and null IDs.
* Operators that compare documents treat rows with the same ``doc_id`` and ``text`` as one document.
"""

from pyspark import cloudpickle

import civicroles

# Pickle the library by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(civicroles)
