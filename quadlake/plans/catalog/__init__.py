"""Terms, accounts, courses, sections, enrollments and daily course activity."""
