"""Schema-agnostic DataFrame transformations.

The operators exchange four kinds of DataFrame:

- a **feed** of raw records: `seq`, `db_name`, `table_name`, `arrived_at` and a JSON `payload`;
- a **typed log**: `seq`, `op` and the structs `before_row` and `after_row`;
- a **changelog**: `seq`, `row_kind` (+I, -U, +U or -D) and the table's columns;
- **changes**: `seq`, `is_delete` and the table's columns. The highest `seq` per key is its current state.

`seq` is a change's log position and the only authoritative ordering. Rows with the same `seq` are duplicates.

Operators that process each key in order first count and sample their input to detect hot keys. If that
input is expensive to compute, pass a cheaper DataFrame with a similar key distribution as `like`.
"""
