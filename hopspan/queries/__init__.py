"""Built-in queries over a dataset folder, each a function of (spark, data_dir).

Queries that write tables also take `output`, a folder that must not exist yet. It defaults to a
new folder under the session's checkpoint directory.

Each module has a `_sql` companion with equivalent DuckDB SQL, used as a reference in the tests.
"""
