"""External tools in course navigation, their launch pages and their meetings."""
