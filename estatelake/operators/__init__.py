"""DataFrame operators shared by the jobs: versions, validation, dedup, joins."""
