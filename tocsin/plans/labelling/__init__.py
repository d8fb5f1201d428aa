"""Jobs that build model service prompts, parse responses into labels and validate stored labels."""
