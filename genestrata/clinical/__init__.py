"""Clinical visit data from post-infection follow-up of participants."""
