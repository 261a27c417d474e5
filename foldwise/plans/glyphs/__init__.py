"""Jobs that preprocess the stored glyph crops and train font classifiers on them."""
