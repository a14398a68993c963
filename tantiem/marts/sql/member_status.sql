-- uses: members_with_reason
SELECT MdlMedlemsnr, MdlAvlidenUpphort, MdlAvlidenUpphortDatum, MdlStatus, MdlStatusDatum,
    MdlStatusOrsak, MdlStatusOrsaksdatum, MdlStatusAvslut, MdlKon, MdlSallskapsbyte,
    MdlStoppadUtbetalning
FROM members_with_reason
