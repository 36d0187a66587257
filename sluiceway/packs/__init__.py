"""Table packs: declarative table definitions for each type of service, built on its landed API pages or files.

Column names match the source service. Timestamps used to order changes are typed, never compared as strings.
"""

from sluiceway.packs import (
    attribution,
    chat,
    clinical,
    code,
    crm,
    drive,
    helpdesk,
    historian,
    hr,
    imaging,
    mail,
    poll,
    product,
    retail_ads,
    salesdesk,
    social_ads,
    survey,
    web_report,
)

SERVICES = {
    pack.SERVICE.name: pack.SERVICE
    for pack in (
        attribution,
        chat,
        clinical,
        code,
        crm,
        drive,
        helpdesk,
        historian,
        hr,
        imaging,
        mail,
        poll,
        product,
        retail_ads,
        salesdesk,
        social_ads,
        survey,
        web_report,
    )
}
