"""Tree models that predict the stay class: distributed training, tuning, scoring, explanation and persistence."""
