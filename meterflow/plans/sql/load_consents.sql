SELECT number, number_hash, consent, consents FROM decisions
