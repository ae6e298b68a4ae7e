"""Table maintenance: merge new extracts, renumber members and delete members.

The functions write to an open `Store` and leave publishing to the caller, so multiple operations
can be committed atomically.
"""
