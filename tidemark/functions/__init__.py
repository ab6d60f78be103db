"""Column expressions: the change-event envelope, record ids and validity, typed row images, split-range arithmetic."""
