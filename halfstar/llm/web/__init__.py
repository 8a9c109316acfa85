"""Web page archiving and main content extraction."""
