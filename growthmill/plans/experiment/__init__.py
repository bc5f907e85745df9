"""Advertising A/B test: the treatment arm saw ads (``ad``), the control a public service announcement (``psa``)."""
