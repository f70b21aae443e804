"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents and the names of its id and text columns. Null text is
always treated as empty. Operators that add columns overwrite input columns with the same names and
pass the rest through; operators that return a new table ignore extra columns.
"""

from pyspark import cloudpickle

import creditroll

# Pickle the library's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(creditroll)
