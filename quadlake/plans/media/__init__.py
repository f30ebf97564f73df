"""Video starts, media items and their links to courses."""
