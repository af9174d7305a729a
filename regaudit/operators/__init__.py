"""DataFrame -> DataFrame building blocks of intake, review and triage.

deliveries (tokens, header checks, file status), batch (pending rows, repeat collapsing, ledger
matching), flags (alumni, repeated and seen names and local parts), intake, replay (one intake
per token date in a single pass), review (edits, conflicts, change check), triage (follow-ups,
relabelling, account and licence rules), numbering and ordering (consecutive numbers without a
global window), reports, sketches (approximate counts, heavy hitters), clusters (connected
components) and joins (size-checked broadcasts).
"""
