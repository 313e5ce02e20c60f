"""Change data capture (CDC) processing: upserts, incremental marts, and account and order history.

A customer or order update contains a full new version of its row. Versions are ordered by
``changed_at``, then ``update_id``, and any update supersedes the raw row. A payment update
appends one payment. Updates may be late, out of order or duplicated.
"""
