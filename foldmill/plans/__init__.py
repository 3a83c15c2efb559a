"""End-to-end jobs that chain operators and learners and publish their results."""
