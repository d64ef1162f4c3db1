"""Landing zone: validate, audit and load delivered files from their file listing and raw records."""
