-- Zero-gap schedule: hiring starts hiring + 2 x onboarding days before the departure.
SELECT * FROM schedule
