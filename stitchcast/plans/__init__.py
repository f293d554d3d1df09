"""Multi-step jobs that write their results to a store or export them.

Timestamps and run IDs are passed as arguments, and each job commits its changes atomically at the
end. Jobs are therefore idempotent: rerunning after an interruption produces the same tables.
"""
