"""Writers for files, topics, search indexes, key-value hashes and tables.

Every writer has a service transport and a folder store with the same
semantics (keyed, idempotent, newest version wins), so jobs run and can be
checked without the services.
"""
