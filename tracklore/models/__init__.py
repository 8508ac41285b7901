"""Models trained on the cleaned tables and saved for later inference on new rows."""
