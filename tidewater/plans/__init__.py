"""End-to-end jobs: each module holds DataFrame functions and the query functions built on them."""
