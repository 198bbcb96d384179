"""Table extraction from the word bounding boxes of printed laboratory reports."""
