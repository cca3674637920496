"""Models trained on click timestamps. User ids are never used as features."""
